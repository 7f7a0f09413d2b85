"""Entry points that replay stored tables through each streaming job and return its final output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oddsmill import tables
from oddsmill.ingest import market_merge
from oddsmill.ingest.failures import NOT_RETURNED
from oddsmill.operators.rows import union_all
from oddsmill.sources.folders import TableReader, open_warehouse
from oddsmill.sources.scratch import new_scratch_dir
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming import bronze, end_to_end, findings, gold, markets, responses
from oddsmill.streaming.feed import Feed, replay

Job = Callable[[Warehouse, Feed], None]


def _run_on_response_stream(
    spark: SparkSession, data_dir: str, job: Job
) -> TableReader:
    warehouse = open_warehouse(spark)
    replay(spark, data_dir, [tables.API_RESPONSES], partial(job, warehouse))
    return warehouse.current().read


def _run_on_market_stream(
    spark: SparkSession, data_dir: str, job: Job, *seed_tables: tables.Table
) -> TableReader:
    warehouse = open_warehouse(spark, data_dir=data_dir, adopt=seed_tables)
    replay(spark, data_dir, [tables.RAW_MARKETS], partial(job, warehouse))
    return warehouse.current().read


def stream_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses into an empty warehouse and return its event mart."""
    return _run_on_response_stream(spark, data_dir, end_to_end.run)(
        tables.EVENT_SUMMARY
    )


def stream_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses into silver and return each run's counts, findings and strict check result."""
    return findings.build_audit_report(
        _run_on_response_stream(spark, data_dir, end_to_end.run_to_silver)
    )


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both marts from streamed bronze rows and return the final market mart."""
    warehouse = open_warehouse(spark, data_dir=data_dir, adopt=tables.SILVER_TABLES)
    replay(spark, data_dir, tables.RAW_TABLES, partial(gold.keep_fresh, warehouse))
    return warehouse.read(tables.MARKET_ENRICHED)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses into bronze and return the lineage of each stored document."""
    read_table = _run_on_response_stream(spark, data_dir, bronze.ingest)
    return union_all(
        read_table(table).selectExpr(
            "run_id",
            f"'{entity_type}' AS entity_type",
            f"{table.key[-1]} AS entity_id",
            "fetch_place.response_id",
            "fetch_place.event_id",
            "quoted" if table is tables.RAW_MARKETS else "boolean(NULL) AS quoted",
        )
        for entity_type, table in tables.RAW_BY_ENTITY_TYPE.items()
    )


def stream_two_pass_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match nested markets with their quotes as both fetch passes stream in, in any order."""
    read_table = _run_on_response_stream(spark, data_dir, responses.merge_passes)
    return market_merge.figures(read_table(responses.MERGED_MARKETS))


def stream_first_seen_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each series once per run, with the response and event in which it was first seen."""
    job = partial(responses.first_seen_series, new_scratch_dir(spark, "series"))
    return replay(spark, data_dir, [tables.API_RESPONSES], job).drop("raw_payload")


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record failed requests as they arrive, and missing events when the input ends.

    `root_cause` is the first failed request's error, or null for an event that was only missing.
    """
    errors_df = _run_on_response_stream(spark, data_dir, bronze.record_failures)(
        tables.FETCH_ERRORS
    )
    root_cause_expr = f"nullif(root_cause, '{NOT_RETURNED}') AS root_cause"
    return errors_df.selectExpr(
        *tables.FETCH_ERRORS.key, "error_type", "retry_count", root_cause_expr
    )


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed attempts per endpoint and 15-minute window, flagging failure rates above 10%."""
    return _run_on_response_stream(spark, data_dir, responses.watch_failures)(
        responses.FAILURE_WINDOWS
    )


def stream_silver_markets_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed bronze markets into the existing silver table, across a stop and restart."""
    table = tables.SILVER_MARKETS
    read_table = _run_on_market_stream(
        spark, data_dir, markets.keep_silver_current, table
    )
    return read_table(table).selectExpr(*table.columns)


def stream_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-event totals over the latest market snapshots, updated in each micro-batch."""
    return _run_on_market_stream(spark, data_dir, markets.keep_totals_current)(
        markets.EVENT_TOTALS
    )
