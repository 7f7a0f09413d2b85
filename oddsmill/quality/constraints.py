"""Unique key, not-null and foreign key constraints.

The jobs satisfy these constraints by construction, but Parquet does not enforce them, so
externally written tables are validated when they are imported into a warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr

from oddsmill import tables
from oddsmill.operators.rows import union_all
from oddsmill.sources.folders import TableReader

_ENVELOPE_COLUMNS = ("source_endpoint", "ingested_at", "raw_payload")

# Non-nullable columns, in addition to the key columns.
REQUIRED_COLUMNS = {
    tables.ETL_RUNS: ("started_at", "status"),
    tables.RAW_SERIES: _ENVELOPE_COLUMNS,
    tables.RAW_EVENTS: _ENVELOPE_COLUMNS,
    tables.RAW_MARKETS: ("event_id", *_ENVELOPE_COLUMNS),
    tables.FETCH_ERRORS: ("endpoint", "error_type", "retry_count", "attempted_at"),
    tables.SILVER_SERIES: (),
    tables.SILVER_EVENTS: (),
    tables.SILVER_EVENT_SERIES: ("is_primary",),
    tables.SILVER_MARKETS: ("market_id", "event_id"),
}

# Columns that the jobs generate. Imported rows must already have values for them.
GENERATED_COLUMNS = {
    tables.ETL_RUNS: tables.COUNTERS,
    **dict.fromkeys(tables.BRONZE_TABLES, ("row_id",)),
    **dict.fromkeys(tables.SILVER_TABLES, ("ingested_at",)),
    tables.SILVER_EVENT_SERIES: (),
}

# The parent tables referenced by each table's foreign keys.
PARENT_TABLES = {
    tables.SILVER_EVENT_SERIES: (tables.SILVER_EVENTS, tables.SILVER_SERIES),
    tables.SILVER_MARKETS: (tables.SILVER_EVENTS,),
}


def has_missing_value(table: tables.Table, *extra_columns: str) -> Column:
    """Return a condition that is true if any key, required or extra column is null."""
    return expr(
        " OR ".join(
            f"{name} IS NULL"
            for name in (*table.key, *REQUIRED_COLUMNS[table], *extra_columns)
        )
    )


def count_violations(read_table: TableReader) -> DataFrame:
    """Count total rows, duplicate keys, surplus duplicate rows and incomplete rows per table."""
    return union_all(
        _count_table_violations(table, read_table(table)) for table in REQUIRED_COLUMNS
    )


def _count_table_violations(table: tables.Table, df: DataFrame) -> DataFrame:
    key_counts = df.groupBy(*table.key).agg(
        count("*").alias("copies"), count_if(has_missing_value(table)).alias("gaps")
    )
    return key_counts.selectExpr(
        f"'{table.name}' AS table_name",
        "coalesce(sum(copies), 0) AS row_count",
        "count_if(copies > 1) AS repeated_keys",
        "coalesce(sum(copies - 1), 0) AS surplus_rows",
        "coalesce(sum(gaps), 0) AS incomplete_rows",
    )
