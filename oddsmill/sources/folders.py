"""Helpers for reading tables from a data directory or initializing a warehouse from one."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from oddsmill.sources.scratch import new_scratch_dir
from oddsmill.sources.warehouse import Warehouse
from oddsmill.tables import API_RESPONSES, Table

TableReader = Callable[[Table], DataFrame]

# Malformed bodies from the source are expected; a malformed envelope is a fetcher bug, so fail fast.
LANDING_OPTIONS = {"recursiveFileLookup": "true", "mode": "FAILFAST"}


def get_table_path(data_dir: str, table: Table) -> str:
    """Return the path of the table's `<name>.parquet` file or directory under `data_dir`."""
    return f"{data_dir}/{table.name}.parquet"


def read_landing(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Recursively read HTTP attempts from the Parquet or JSON Lines files at a location."""
    reader = spark.read.schema(API_RESPONSES.schema).options(**LANDING_OPTIONS)
    return reader.load(location, file_format)


def read_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read HTTP attempts from a data directory's landing zone."""
    return read_landing(spark, get_table_path(data_dir, API_RESPONSES))


def make_table_reader(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a function that reads tables from a data directory or the latest warehouse version.

    Landing tables are not versioned and are always read directly from the directory.
    """
    version = Warehouse(spark, data_dir).current()

    def read_table(table: Table) -> DataFrame:
        if version.number and table.layer != "landing":
            return version.read(table)
        return spark.read.schema(table.schema).parquet(get_table_path(data_dir, table))

    return read_table


def open_warehouse(
    spark: SparkSession,
    location: str | None = None,
    data_dir: str | None = None,
    adopt: Iterable[Table] = (),
) -> Warehouse:
    """Open the warehouse at `location`, or create one in the checkpoint directory.

    Tables in `adopt` that do not exist yet are created on top of their files in `data_dir`. Those
    files are neither copied nor modified, so they must remain in place.
    """
    warehouse = Warehouse(spark, location or new_scratch_dir(spark, "warehouse"))
    with warehouse.transaction() as txn:
        for table in adopt:
            txn.create(table, adopt=get_table_path(data_dir, table))
    return warehouse
