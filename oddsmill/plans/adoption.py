"""Import another warehouse's tables, applying the constraints that its database enforced."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, to_json, when

from oddsmill import tables
from oddsmill.gold import publish
from oddsmill.operators.joins import lookup_join
from oddsmill.operators.rows import union_all
from oddsmill.quality.constraints import (
    GENERATED_COLUMNS,
    PARENT_TABLES,
    REQUIRED_COLUMNS,
    has_missing_value,
)
from oddsmill.session import run_concurrently
from oddsmill.sources.files import HadoopFileSystem
from oddsmill.sources.folders import get_table_path
from oddsmill.sources.scratch import ScratchSpace
from oddsmill.sources.warehouse import TableLayout, Transaction, Warehouse
from oddsmill.tables import ADOPTION_REJECTS, ADOPTION_REPORT, Table

# Warehouse property: the data directory that the tables were imported from.
ADOPTED_FROM = "adopted_from"

REASONS = ("missing_value", "repeated_key", "orphaned", "adopted")
# Tables that are deduplicated by keeping the last row per key. All others keep the first.
_KEEP_LAST_TABLES = (tables.RAW_MARKETS, tables.FETCH_ERRORS)
_ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def adopt(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Import a data directory's tables into an empty warehouse, publish gold and return row counts.

    Rows that violate a not-null, unique key or foreign key constraint are written as JSON to
    `adoption_rejects` instead. All tables are committed atomically. Importing the same directory
    again copies nothing, and a warehouse that holds other data raises `ValueError`.
    """
    source_dir = HadoopFileSystem(warehouse.spark, data_dir).absolute(data_dir)
    with warehouse.transaction() as txn, ScratchSpace(warehouse.spark) as scratch:
        if txn.properties.get(ADOPTED_FROM) != source_dir:
            if any(
                txn.layouts.get(table.name, TableLayout()) != TableLayout()
                for table in REQUIRED_COLUMNS
            ):
                raise ValueError(f"{warehouse.root} already holds tables")
            _copy_all_tables(txn, scratch, source_dir)
            txn.properties[ADOPTED_FROM] = source_dir
    publish.refresh(warehouse)
    return warehouse.read(ADOPTION_REPORT)


def _copy_all_tables(txn: Transaction, scratch: ScratchSpace, data_dir: str) -> None:
    spark = txn.spark

    def copy_table(table: Table) -> tuple[Mapping[str, int], DataFrame]:
        classified_df = _classify_rows(txn, scratch, table, data_dir)
        row_json = to_json(struct(*table.types), _ROW_JSON_OPTIONS)
        rejected_df, counts = scratch.stage_measured(
            classified_df.filter("reason != 'adopted'")
            .select(lit(table.name), "reason", row_json)
            .toDF(*ADOPTION_REJECTS.columns),
            **{reason: count_if(col("reason") == reason) for reason in REASONS},
        )
        adopted_df = txn.replace(table, classified_df.filter("reason = 'adopted'"))
        return counts | dict(adopted=adopted_df.count()), rejected_df

    results = {}
    for table_group in (
        [table for table in REQUIRED_COLUMNS if table not in PARENT_TABLES],
        PARENT_TABLES,
    ):
        results.update(
            zip(
                table_group,
                run_concurrently(
                    spark, *(partial(copy_table, table) for table in table_group)
                ),
            )
        )
    values_sql = ", ".join(
        str((table.name, sum(counts.values()), *(counts[reason] for reason in REASONS)))
        for table, (counts, _) in results.items()
    )
    txn.replace(
        ADOPTION_REPORT,
        spark.sql(f"VALUES {values_sql}").toDF(*ADOPTION_REPORT.columns),
    )
    txn.replace(
        ADOPTION_REJECTS, union_all(rejected_df for _, rejected_df in results.values())
    )


def _classify_rows(
    txn: Transaction, scratch: ScratchSpace, table: Table, data_dir: str
) -> DataFrame:
    """Return a table's rows, each labeled with the first `reason` that applies.

    Duplicate and orphaned keys are detected using only the key columns. There are usually few
    enough to broadcast, so the full rows are not shuffled.
    """
    order_cols = [col("row_id")] if "row_id" in table.columns else []
    row_position = struct(
        *order_cols, "_metadata.file_path", "_metadata.row_index"
    ).alias("place")
    source_df = txn.spark.read.schema(table.schema).parquet(
        get_table_path(data_dir, table)
    )
    df = source_df.select("*", row_position)
    is_incomplete = has_missing_value(table, *GENERATED_COLUMNS[table])
    complete_df = df.filter(~is_incomplete)

    retained_position = (F.max if table in _KEEP_LAST_TABLES else F.min)("place").alias(
        "winner"
    )
    duplicate_keys = (
        complete_df.groupBy(*table.key)
        .agg(retained_position, count("*").alias("n"))
        .filter("n > 1")
    )
    df = lookup_join(df, scratch.stage(duplicate_keys), table.key, spread_by="place")
    reason = when(is_incomplete, "missing_value").when(
        expr("place != winner"), "repeated_key"
    )
    for parent in PARENT_TABLES.get(table, ()):
        foreign_key = list(parent.key)
        orphaned_keys = (
            complete_df.select(foreign_key)
            .distinct()
            .join(txn.read(parent), foreign_key, "left_anti")
        )
        orphaned_keys = scratch.stage(orphaned_keys.withColumn(parent.name, lit(True)))
        df = lookup_join(df, orphaned_keys, foreign_key, spread_by="place")
        reason = reason.when(col(parent.name), "orphaned")
    return df.withColumn("reason", reason.otherwise("adopted"))
