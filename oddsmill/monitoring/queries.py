"""Ledger operations and monitoring reports over the tables in a data folder.

Queries that write use `warehouse_dir`, or a new warehouse under the checkpoint directory if unset.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from oddsmill import tables
from oddsmill.ingest.failures import compute_run_counters
from oddsmill.ingest.responses import decode, drop_bodies
from oddsmill.monitoring import fetch_health, ledger, sizes
from oddsmill.silver.payloads import MARKETS, snapshots
from oddsmill.sources.folders import (
    read_landed_responses,
    open_warehouse,
    make_table_reader,
)
from oddsmill.sources.scratch import ScratchSpace, stage
from oddsmill.tables import ETL_RUNS, FETCH_ERRORS, RAW_EVENTS, RAW_MARKETS

# Default start time for `run_open_or_resume`.
SCHEDULED_START = datetime(2026, 3, 17, 6, tzinfo=timezone.utc)


def run_open_or_resume(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = SCHEDULED_START,
) -> DataFrame:
    """Resume the latest unfinished run, or open a new one starting at `now`, and return it."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, [ETL_RUNS])
    run_start = ledger.open_or_resume_run(warehouse, now)
    selected_run = warehouse.read(ETL_RUNS).filter(col("run_id") == run_start.run_id)
    return selected_run.select(
        "run_id",
        lit(run_start.action).alias("action"),
        "started_at",
        lit(run_start.other_running).cast("bigint").alias("other_running"),
    )


def run_ledger_complete(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Complete the landed runs with their counters and return the ledger with a `change` column."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, [ETL_RUNS])
    existing_runs = warehouse.read(ETL_RUNS).selectExpr("run_id", "true AS was_known")
    with ScratchSpace(spark) as scratch:
        decoded = drop_bodies(decode(read_landed_responses(spark, data_dir)))
        counters = stage(compute_run_counters(scratch.stage(decoded)))
    ledger.complete(warehouse, counters)

    changes = counters.join(existing_runs, "run_id", "left").selectExpr(
        "run_id", "if(was_known, 'updated', 'added') AS change"
    )
    return (
        warehouse.read(ETL_RUNS)
        .join(changes, "run_id", "left")
        .selectExpr(
            "run_id", "status", *tables.COUNTERS, "coalesce(change, 'none') AS change"
        )
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's duration, failure rates and change in the number of fetched markets."""
    return ledger.history(make_table_reader(spark, data_dir)(ETL_RUNS))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's recorded counters with the actual bronze row counts."""
    return ledger.reconcile_counters(make_table_reader(spark, data_dir))


def failure_rate_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each run's event failure rate and write runs above 10% to the `alerts` table."""
    warehouse = open_warehouse(
        spark, warehouse_dir, data_dir, [RAW_EVENTS, FETCH_ERRORS]
    )
    with warehouse.transaction() as txn:
        rates = stage(
            fetch_health.compute_failure_rates(
                txn.read(RAW_EVENTS), txn.read(FETCH_ERRORS)
            )
        )
        txn.patch(tables.ALERTS, rates.filter("alert"))
    return rates


def _read_errors_and_loaded_entities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    read_table = make_table_reader(spark, data_dir)
    return read_table(FETCH_ERRORS), fetch_health.get_loaded_entities(
        read_table(RAW_EVENTS), read_table(RAW_MARKETS)
    )


def failures_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters and later recoveries by run, entity type and error type."""
    return fetch_health.count_failures_by_type(
        *_read_errors_and_loaded_entities(spark, data_dir)
    )


def retry_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retry requests of up to 50 ids for dead-lettered entities that no later run loaded."""
    return fetch_health.build_retry_plan(
        *_read_errors_and_loaded_entities(spark, data_dir)
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities dead-lettered in consecutive runs: persistent, not transient, failures."""
    return fetch_health.find_failure_streaks(
        make_table_reader(spark, data_dir)(FETCH_ERRORS)
    )


def request_retry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests that were retried or returned no data, per run and endpoint."""
    return fetch_health.compute_retry_stats(
        decode(read_landed_responses(spark, data_dir))
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the event and market tables in bronze, silver and gold."""
    return sizes.count_rows_by_layer(make_table_reader(spark, data_dir))


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct markets and events per ingestion day and cumulatively."""
    return sizes.estimate_distinct_by_day(
        make_table_reader(spark, data_dir)(RAW_MARKETS)
    )


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market volume and liquidity quantiles per run, for drift detection."""
    return sizes.estimate_quantiles_by_run(
        snapshots(MARKETS, make_table_reader(spark, data_dir)(RAW_MARKETS))
    )


def heavy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter events that account for at least 1% of the market history rows."""
    return sizes.find_heavy_hitter_events(
        make_table_reader(spark, data_dir)(RAW_MARKETS)
    )
