"""A copy of the event and market history, partitioned by UTC ingestion date.

The bronze tables are partitioned by run, which suits loading. This copy is optimized for
single-day reads and date-based retention.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from oddsmill.functions.dates import utc_date
from oddsmill.operators.grouping import sum_by_key
from oddsmill.operators.rows import union_all
from oddsmill.session import run_concurrently
from oddsmill.sources.folders import TableReader
from oddsmill.sources.warehouse import Warehouse
from oddsmill.tables import RAW_EVENTS, RAW_MARKETS, Table

RETENTION_DAYS = 7

DATE_PARTITIONED_TABLES = {
    raw_table: replace(
        raw_table,
        name=f"{raw_table.name}_by_date",
        bookkeeping=raw_table.bookkeeping | dict(ingest_date="date"),
        partition="ingest_date",
    )
    for raw_table in (RAW_EVENTS, RAW_MARKETS)
}

PRUNE_REPORT = Table(
    "bronze",
    "prune_report",
    ("table_name", "run_id"),
    dict(
        table_name="string",
        run_id="string",
        kept_rows="bigint",
        pruned_rows="bigint",
        entities_lost="bigint",
    ),
)


def copy(
    warehouse: Warehouse, read_table: TableReader, dates: Collection[date] | None = None
) -> None:
    """Copy bronze rows into date partitions, overwriting all partitions or only those in `dates`.

    Each task writes its own rows to their date partitions. Repartitioning by date first would
    shuffle every payload and send all rows of a high-volume date to a single task.
    """
    with warehouse.transaction() as txn:

        def write_table(raw_table: Table) -> None:
            df = read_table(raw_table).withColumn(
                "ingest_date", utc_date("ingested_at")
            )
            if dates is None:
                txn.clear(DATE_PARTITIONED_TABLES[raw_table])
            else:
                df = df.filter(col("ingest_date").isin(list(dates)))
            txn.replace(
                DATE_PARTITIONED_TABLES[raw_table],
                df,
                [day.isoformat() for day in dates or ()],
            )

        run_concurrently(
            warehouse.spark,
            *(partial(write_table, raw_table) for raw_table in DATE_PARTITIONED_TABLES),
        )


def summarize_partitions(read_table: TableReader) -> DataFrame:
    """Return the row count, run statistics and payload bytes per table and date partition."""
    return (
        _union_dated_tables(read_table)
        .groupBy("table_name", "ingest_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("run_id").alias("run_count"),
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
            F.sum("bytes").alias("payload_bytes"),
        )
    )


def prune_expired_partitions(
    warehouse: Warehouse, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Drop expired partitions and report the retained and pruned row counts per run.

    The retention window is `retention_days` calendar days ending at the latest partition, not at
    the current date. Retained partitions are not rewritten.
    """
    if retention_days < 1:
        raise ValueError("at least one day has to be kept")
    with warehouse.transaction() as txn:
        partition_dates = sorted(
            {
                day
                for table in DATE_PARTITIONED_TABLES.values()
                for day in txn.partitions(table)
            }
        )
        latest_date = (
            date.fromisoformat(partition_dates[-1]) if partition_dates else date.max
        )
        cutoff_date = latest_date - timedelta(days=retention_days - 1)
        report = txn.replace(
            PRUNE_REPORT,
            _build_prune_report(_union_dated_tables(txn.read), cutoff_date),
        )
        for table in DATE_PARTITIONED_TABLES.values():
            txn.drop_partitions(
                table, [day for day in partition_dates if day < cutoff_date.isoformat()]
            )
    return report


def _union_dated_tables(read_table: TableReader) -> DataFrame:
    return union_all(
        read_table(dated_table).selectExpr(
            f"'{raw_table.name}' AS table_name",
            "ingest_date",
            "run_id",
            f"{raw_table.key[-1]} AS entity_id",
            "octet_length(raw_payload) AS bytes",
        )
        for raw_table, dated_table in DATE_PARTITIONED_TABLES.items()
    )


def _build_prune_report(df: DataFrame, cutoff_date: date) -> DataFrame:
    df = df.withColumn("kept", col("ingest_date") >= lit(cutoff_date))
    lost_entities = df.filter("NOT kept").join(
        df.filter("kept"), ["table_name", "entity_id"], "left_anti"
    )
    key = PRUNE_REPORT.key
    row_counts = df.selectExpr(
        *key, "int(kept) AS kept_rows", "int(NOT kept) AS pruned_rows"
    )
    return sum_by_key(
        [row_counts, lost_entities.selectExpr(*key, "1 AS entities_lost")], key
    )
