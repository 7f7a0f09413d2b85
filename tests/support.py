"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from oddsmill import catalog, tables
from oddsmill.tables import Table

INPUT_TABLES = (
    tables.ID_LIST_LINES,
    tables.API_RESPONSES,
    tables.ETL_RUNS,
    *tables.BRONZE_TABLES,
    *tables.SILVER_TABLES,
)

Rows = list[dict]
TableData = dict[Table, Rows]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    tables.MONEY: pa.decimal128(20, 6),
    tables.PRICE: pa.decimal128(10, 6),
    tables.LIST: pa.list_(pa.string()),
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the table's input schema. Missing fields are null."""
    columns = dict(table.columns)
    if table in (tables.SILVER_SERIES, tables.SILVER_EVENTS, tables.SILVER_MARKETS):
        columns["ingested_at"] = "timestamp"
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def create_df_from_columns(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def write_input_tables(data_dir: Path, data: Mapping[Table, Rows]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(table, data.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def read_input_tables(data_dir: str) -> TableData:
    return {
        t: pq.read_table(f"{data_dir}/{t.name}.parquet").to_pylist()
        for t in INPUT_TABLES
    }


def run_sql(query_name: str, data: Mapping[Table, Rows]) -> Rows:
    """Run the named reference SQL query in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.register(table.name, to_arrow_table(table, data.get(table, [])))
        result = connection.sql(catalog.build_reference_sql(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def index_by_key(rows: Rows | DataFrame, *key_cols: str) -> dict:
    """Index rows by the key columns, asserting that the key is unique."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def assert_same_rows(actual: Rows | DataFrame, expected: Rows | DataFrame) -> None:
    """Assert that the rows match in any order. Only doubles are compared with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        mismatched_cols = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> list[str]:
    return [
        str(value.timestamp() if isinstance(value, datetime) else value)
        for value in row.values()
        if not isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-12)
    return actual == expected
