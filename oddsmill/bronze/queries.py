"""Bronze queries over the tables in a data directory.

Queries that write tables use `warehouse_dir`, or a new warehouse under the checkpoint directory.
The data directory is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from oddsmill import tables
from oddsmill.bronze import by_date, contents, load
from oddsmill.functions.dates import utc_now
from oddsmill.silver import payloads
from oddsmill.silver.payloads import TEXT, Field
from oddsmill.sources.folders import (
    read_landed_responses,
    open_warehouse,
    make_table_reader,
)


def bronze_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the landed responses into all bronze tables, and return per-run counters."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, tables.BRONZE_TABLES)
    return load.load(warehouse, read_landed_responses(spark, data_dir))


def _load_and_read_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: tables.Table
) -> DataFrame:
    """Load one raw table and return it with `origin` and `response_id` lineage columns."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, [table])
    now = utc_now()
    pre_load_snapshot = warehouse.current()
    runs = load.load_table(
        warehouse, table, read_landed_responses(spark, data_dir), now
    )

    loaded = warehouse.read(table)
    is_written = col("fetch_place").isNotNull() & (col("ingested_at") == lit(now))
    origin = when(~is_written, "stored")
    if table is tables.RAW_MARKETS:
        existing_keys = pre_load_snapshot.read(table, runs).selectExpr(
            *table.key, "true AS existed"
        )
        loaded = loaded.join(existing_keys, list(table.key), "left")
        origin = origin.when(col("existed"), "replaced")
    response_id = when(is_written, col("fetch_place.response_id"))
    return loaded.withColumns(
        {"origin": origin.otherwise("landed"), "response_id": response_id}
    )


def bronze_events_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append landed events to `raw_events`, keeping the first per run, and return the table."""
    fields = dict(title=Field(TEXT, "title"), updated_text=Field(TEXT, "updatedAt"))
    events = _load_and_read_table(spark, data_dir, warehouse_dir, tables.RAW_EVENTS)
    return payloads.extract_fields(events, fields).select(
        "run_id", "event_id", "origin", "response_id", "source_endpoint", *fields
    )


def bronze_series_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append series nested in landed events to `raw_series`, once per run, and return the table."""
    fields = dict(title=Field(TEXT, "title")) | payloads.SERIES.subset("volume")
    series = _load_and_read_table(spark, data_dir, warehouse_dir, tables.RAW_SERIES)
    return payloads.extract_fields(series, fields).select(
        "run_id", "series_id", "origin", "response_id", "source_endpoint", *fields
    )


def bronze_markets_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert merged markets into `raw_markets` (last payload, first parent); return the table."""
    metric_fields = payloads.MARKETS.subset("volume24hr", "volume", "liquidity")
    fields = dict(payload_event_id=payloads.MARKETS.fields["event_id"]) | metric_fields
    markets = _load_and_read_table(spark, data_dir, warehouse_dir, tables.RAW_MARKETS)
    return payloads.extract_fields(markets, fields).select(
        "run_id", "market_id", "event_id", "origin", *fields
    )


def dead_letters_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert failed and missing entities into `fetch_errors`, each with its root cause."""
    table = tables.FETCH_ERRORS
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, [table])
    load.load_table(warehouse, table, read_landed_responses(spark, data_dir))
    return warehouse.read(table).select(
        *table.key, "endpoint", "error_type", "retry_count", "root_cause"
    )


def bronze_by_ingestion_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Partition the event and market history by ingestion date, and summarize each partition."""
    warehouse = open_warehouse(spark, warehouse_dir)
    by_date.copy(warehouse, make_table_reader(spark, data_dir))
    return by_date.summarize_partitions(warehouse.read)


def bronze_retention_prune(
    spark: SparkSession, data_dir: str, retention_days: int = by_date.RETENTION_DAYS
) -> DataFrame:
    """Prune expired partitions from a new date-partitioned copy, and return the prune report."""
    scratch_warehouse = open_warehouse(spark)
    by_date.copy(scratch_warehouse, make_table_reader(spark, data_dir))
    report = by_date.prune_expired_partitions(scratch_warehouse, retention_days)
    scratch_warehouse.sweep(grace_seconds=0)
    return report


def nested_children_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the markets and series nested in event payloads, with their parent and position."""
    return contents.extract_nested_children(
        make_table_reader(spark, data_dir)(tables.RAW_EVENTS)
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: the frequency and run range of each payload field and JSON type."""
    return contents.profile_payload_fields(make_table_reader(spark, data_dir))
