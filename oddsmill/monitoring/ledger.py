"""The run ledger: one row per run, with status `running` until all its outputs are published.

The ledger grows with the number of runs rather than data volume, so unpartitioned windows are safe.
"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from oddsmill import tables
from oddsmill.functions import casts
from oddsmill.functions.dates import seconds_between, utc_now
from oddsmill.functions.measures import safe_divide
from oddsmill.operators.grouping import sum_by_key
from oddsmill.operators.upsert import upsert
from oddsmill.sources.folders import TableReader
from oddsmill.sources.warehouse import Warehouse
from oddsmill.tables import COUNTERS, ETL_RUNS, LOADED_RESPONSES

RUNNING = "running"
COMPLETED = "completed"

# A run id is the run's UTC start time, so run ids sort chronologically.
RUN_ID_FORMAT = "%Y-%m-%dT%H:%M:%SZ"


class RunStart(NamedTuple):
    """The selected run, its action (`resume` or `open`) and the count of other unfinished runs."""

    run_id: str
    action: str
    other_running: int


def find_unfinished_run(ledger: DataFrame) -> RunStart | None:
    """Return the latest run that is still `running`, if any. Failed runs are never resumed."""
    latest_run_id = max_by("run_id", struct("started_at", "run_id"))
    run_id, running_count = (
        ledger.filter(col("status") == RUNNING).agg(latest_run_id, count("*")).first()
    )
    return RunStart(run_id, "resume", running_count - 1) if running_count else None


def open_or_resume_run(warehouse: Warehouse, now: datetime | None = None) -> RunStart:
    """Return the run a fetcher should use: the latest unfinished run, or a newly recorded one."""
    run_start = find_unfinished_run(warehouse.read(ETL_RUNS))
    if run_start is None:
        now = now or utc_now()
        run_start = RunStart(
            now.astimezone(timezone.utc).strftime(RUN_ID_FORMAT), "open", 0
        )
        run_cols = {"run_id": lit(run_start.run_id), "started_at": lit(now)}
        _upsert_running_runs(warehouse, warehouse.spark.range(1).withColumns(run_cols))
    return run_start


def find_pending_runs(warehouse: Warehouse, responses: DataFrame) -> list[str]:
    """Return the ids of landed runs that are incomplete or have responses not marked as loaded."""
    read_table = warehouse.current().read
    key_cols = list(LOADED_RESPONSES.key)
    completed_runs = broadcast(read_table(ETL_RUNS).filter(col("status") == COMPLETED))
    loaded = read_table(LOADED_RESPONSES).join(completed_runs, "run_id", "left_semi")
    pending = responses.select(key_cols).distinct().join(loaded, key_cols, "left_anti")
    return sorted(pending.agg(collect_set("run_id")).first()[0])


def mark_responses_loaded(warehouse: Warehouse, responses: DataFrame) -> None:
    """Mark responses as loaded into the marts. Must be given all responses of each run."""
    with warehouse.transaction() as txn:
        txn.replace(
            LOADED_RESPONSES, responses.select(*LOADED_RESPONSES.key).distinct()
        )


def mark_running(warehouse: Warehouse, responses: DataFrame, now: datetime) -> None:
    """Upsert the runs in `responses` into the ledger with status `running`."""
    _upsert_running_runs(
        warehouse, _with_started_at(responses.select("run_id").distinct(), now)
    )


def complete(
    warehouse: Warehouse, counters: DataFrame, now: datetime | None = None
) -> None:
    """Mark runs `completed` and overwrite their counters, preserving any existing start time."""
    now = now or utc_now()
    status_cols = {"status": lit(COMPLETED), "completed_at": lit(now)}
    _upsert_runs(
        warehouse,
        _with_started_at(counters, now).withColumns(status_cols),
        (*status_cols, *COUNTERS),
    )


def _with_started_at(runs: DataFrame, now: datetime) -> DataFrame:
    return runs.withColumn(
        "started_at", coalesce(casts.instant(col("run_id")), lit(now))
    )


def _upsert_running_runs(warehouse: Warehouse, runs: DataFrame) -> None:
    status_cols = {"status": lit(RUNNING), "completed_at": lit(None).cast("timestamp")}
    _upsert_runs(
        warehouse,
        runs.withColumns(status_cols | dict.fromkeys(COUNTERS, lit(0))),
        tuple(status_cols),
    )


def _upsert_runs(
    warehouse: Warehouse, runs: DataFrame, update_cols: tuple[str, ...]
) -> None:
    with warehouse.transaction() as txn:
        updates = runs.selectExpr(*ETL_RUNS.columns)
        txn.replace(
            ETL_RUNS, upsert(txn.read(ETL_RUNS), updates, ETL_RUNS.key, update_cols)
        )


def history(ledger: DataFrame) -> DataFrame:
    """Return each run's duration, failure rates and market delta since the last completed run."""
    markets_fetched = col("markets_fetched")
    events_failed = col("events_failed")
    status_window = Window.partitionBy("status").orderBy("started_at", "run_id")
    markets_change = when(
        col("status") == COMPLETED,
        markets_fetched - lag(markets_fetched).over(status_window),
    )
    return ledger.select(
        "run_id",
        "status",
        "started_at",
        seconds_between("started_at", "completed_at")
        .cast("double")
        .alias("duration_seconds"),
        "events_fetched",
        "markets_fetched",
        safe_divide(events_failed, col("events_fetched") + events_failed).alias(
            "event_failure_rate"
        ),
        # A market whose quote failed is still written, so `markets_fetched` already includes it.
        safe_divide(col("markets_failed"), markets_fetched).alias(
            "market_failure_rate"
        ),
        markets_change.alias("markets_change"),
    )


def reconcile_counters(read_table: TableReader) -> DataFrame:
    """Compare the ledger's counters with the actual bronze row counts, per run and counter."""
    bronze_counts = [
        read_table(tables.RAW_EVENTS).selectExpr("run_id", "1 AS events_fetched"),
        read_table(tables.RAW_MARKETS).selectExpr("run_id", "1 AS markets_fetched"),
        read_table(tables.RAW_SERIES).selectExpr("run_id", "1 AS series_fetched"),
        read_table(tables.FETCH_ERRORS).selectExpr(
            "run_id",
            "int(entity_type = 'event') AS events_failed",
            "int(entity_type = 'market') AS markets_failed",
        ),
    ]
    stack_args = ", ".join(
        f"'{name}', ledger.{name}, coalesce(bronze.{name}, 0)" for name in COUNTERS
    )
    return (
        read_table(ETL_RUNS)
        .alias("ledger")
        .join(sum_by_key(bronze_counts, ["run_id"]).alias("bronze"), "run_id", "full")
        .selectExpr(
            "*", f"stack({len(COUNTERS)}, {stack_args}) AS (counter, recorded, stored)"
        )
        .selectExpr(
            "run_id",
            "counter",
            "status",
            "recorded",
            "stored",
            "recorded - stored AS difference",
        )
    )


def compute_high_water_marks(ledger: DataFrame, rows: DataFrame) -> DataFrame:
    """For each run in `rows` or the ledger, return the latest start of an earlier completed run."""
    completed_start = when(col("status") == COMPLETED, col("started_at")).alias(
        "good_start"
    )
    runs = (
        ledger.select("run_id", completed_start)
        .unionByName(rows.select("run_id"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(F.max("good_start").alias("good_start"))
    )
    preceding_window = Window.orderBy("run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return runs.select(
        "run_id", F.max("good_start").over(preceding_window).alias("high_water_mark")
    )
