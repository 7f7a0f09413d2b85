"""Silver queries over the tables in a data directory.

Queries that write use `warehouse_dir`, or a new warehouse under the checkpoint directory. The data
directory itself is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmill import tables
from oddsmill.silver import build, payloads
from oddsmill.sources.folders import open_warehouse, make_table_reader


def _read_typed_rows(
    spark: SparkSession, data_dir: str, entity: payloads.Entity
) -> DataFrame:
    typed_df = payloads.typed(entity, make_table_reader(spark, data_dir)(entity.raw))
    return typed_df.filter("readable").selectExpr(
        "row_id", "run_id", *entity.silver.columns
    )


def typed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's valid series payloads, parsed into the silver schema."""
    return _read_typed_rows(spark, data_dir, payloads.SERIES)


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's valid event payloads, parsed into the silver schema."""
    return _read_typed_rows(spark, data_dir, payloads.EVENTS)


def typed_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's valid market payloads, parsed into the silver schema."""
    return _read_typed_rows(spark, data_dir, payloads.MARKETS)


def silver_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the bronze rows that fail to parse, and return them with their invalid columns."""
    with open_warehouse(
        spark, warehouse_dir, data_dir, tables.RAW_TABLES
    ).transaction() as draft:
        typed = payloads.read_typed_entities(draft.read)
        rejected_df = draft.replace(tables.QUARANTINE, build.quarantined(typed))
    return rejected_df.drop("raw_payload")


def _upsert_and_read(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    target: build.UpsertTarget,
) -> DataFrame:
    warehouse = open_warehouse(
        spark, warehouse_dir, data_dir, (target.entity.raw, target.table)
    )
    build.update_table(warehouse, target)
    return warehouse.read(target.table).selectExpr(*target.table.columns)


def upsert_series(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the bronze history into the series table; slug, type and recurrence are preserved."""
    return _upsert_and_read(spark, data_dir, warehouse_dir, build.SERIES)


def upsert_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the bronze history into the events table, updating only title, status and volume."""
    return _upsert_and_read(spark, data_dir, warehouse_dir, build.EVENTS)


def upsert_event_series(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the events' series lists into the link table; links removed from a list are kept."""
    return _upsert_and_read(spark, data_dir, warehouse_dir, build.LINKS)


def upsert_markets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the bronze history into the markets table, updating only metrics and status."""
    return _upsert_and_read(spark, data_dir, warehouse_dir, build.MARKETS)


def silver_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    runs: list[str] | None = None,
) -> DataFrame:
    """Apply bronze runs to all four silver tables; return insert, update and reject counts."""
    input_tables = (*tables.RAW_TABLES, *tables.SILVER_TABLES)
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, input_tables)
    build.build(warehouse, runs)
    return warehouse.read(tables.BUILD_REPORT)
