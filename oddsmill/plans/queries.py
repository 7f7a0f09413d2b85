"""Entry points that run the batch jobs on the tables in a data directory.

Each job writes to `warehouse_dir`, or to a new warehouse under the checkpoint directory. The tables
in the data directory are the initial state; they are read in place and never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from oddsmill import tables
from oddsmill.gold import publish, questions, views
from oddsmill.ingest.id_list import parse_id_lines
from oddsmill.ingest.responses import EVENTS_ENDPOINT, drop_bodies
from oddsmill.operators.grouping import sum_by_key
from oddsmill.operators.rows import union_all
from oddsmill.plans import adoption, jobs, retirement
from oddsmill.silver.build import build
from oddsmill.sources.folders import (
    TableReader,
    read_landed_responses,
    open_warehouse,
    make_table_reader,
)
from oddsmill.sources.scratch import stage

_RAW_AND_SILVER_TABLES = (*tables.RAW_TABLES, *tables.SILVER_TABLES)


def warehouse_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the landed responses on top of the existing tables and return the new event mart."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, jobs.STORED_TABLES)
    jobs.run(warehouse, read_landed_responses(spark, data_dir))
    return warehouse.read(tables.EVENT_SUMMARY)


def warehouse_first_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the landed responses into an empty warehouse and return the market mart."""
    warehouse = open_warehouse(spark, warehouse_dir)
    jobs.run(warehouse, read_landed_responses(spark, data_dir))
    return warehouse.read(tables.MARKET_ENRICHED)


def warehouse_late_catch_up(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Complete the runs using first attempts only, then load the late-arriving retries.

    Returns the market mart, with a `change` column showing how the late responses affected each row.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    responses = read_landed_responses(spark, data_dir)
    mart = tables.MARKET_ENRICHED
    jobs.run(warehouse, responses.filter("attempt = 0"))
    initial_df = warehouse.read(mart).select("condition_id", struct("*").alias("early"))
    jobs.run(warehouse, responses)

    is_unchanged = col("early") == struct(*mart.columns)
    change_type = (
        when(isnull("early"), "insert").when(is_unchanged, "none").otherwise("update")
    )
    joined_df = warehouse.read(mart).join(initial_df, "condition_id", "left")
    return joined_df.select(*mart.columns, change_type.alias("change"))


def warehouse_adopt(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import the tables with constraint checks, publish gold and report adopted and rejected counts."""
    return adoption.adopt(open_warehouse(spark, warehouse_dir), data_dir)


def warehouse_retire_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete events no longer in the id list from silver and gold, and return the deleted rows."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, tables.SILVER_TABLES)
    tracked_ids = parse_id_lines(
        make_table_reader(spark, data_dir)(tables.ID_LIST_LINES)
    )
    return retirement.retire_events(warehouse, tracked_ids)


def warehouse_growth_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh silver and gold from bronze, and record their sizes after each run."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, _RAW_AND_SILVER_TABLES)
    return jobs.refresh_with_growth_history(warehouse)


def warehouse_resume_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resume the crashed run and return the action that the retry took for each of its entities."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, jobs.STORED_TABLES)
    initial_snapshot = warehouse.current()
    responses = read_landed_responses(spark, data_dir)
    decoded_dfs: list[DataFrame] = []
    run_id = jobs.resume(
        warehouse,
        responses,
        with_decoded=lambda df: decoded_dfs.append(stage(drop_bodies(df))),
    )
    return _classify_retry_actions(initial_snapshot.read, decoded_dfs, run_id)


def _classify_retry_actions(
    read_snapshot: TableReader, decoded_dfs: list[DataFrame], run_id: str | None
) -> DataFrame:
    in_run = col("run_id") == lit(run_id)
    key = ("run_id", "entity_type", "entity_id")
    delivered_dfs = [
        decoded_df.filter(col("endpoint") == EVENTS_ENDPOINT)
        .selectExpr(
            "run_id",
            "stack(3, 'event', document_ids, 'series', series_ids, 'market', market_ids)"
            " AS (entity_type, ids)",
        )
        .selectExpr(
            "run_id", "entity_type", "explode(ids) AS entity_id", "1 AS delivered"
        )
        for decoded_df in decoded_dfs
    ]
    stored_dfs = [
        read_snapshot(table)
        .filter(in_run)
        .select("run_id", lit(entity_type), table.key[-1], lit(1), lit(0))
        .toDF(*key, "stored", "delivered")
        for entity_type, table in tables.RAW_BY_ENTITY_TYPE.items()
    ]
    action = (
        when(col("delivered") == 0, "kept")
        .when(col("stored") == 0, "added")
        .when(col("entity_type") == "market", "replaced")
        .otherwise("skipped")
    )
    return sum_by_key([*delivered_dfs, *stored_dfs], key).select(
        *key, action.alias("action")
    )


def warehouse_rebuild_from_bronze(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild silver and gold from the full bronze history and return the event mart."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, tables.RAW_TABLES)
    jobs.refresh_silver_and_gold(warehouse, from_scratch=True)
    return warehouse.read(tables.EVENT_SUMMARY)


def business_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh silver and gold from bronze and answer all four business questions."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, _RAW_AND_SILVER_TABLES)
    jobs.refresh_silver_and_gold(warehouse)
    return questions.report(*map(warehouse.current().read, tables.MARTS))


def gold_serving(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return full results of the four business queries on the SQL views, before and after a refresh."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, _RAW_AND_SILVER_TABLES)

    def query_views(stage_label: str) -> list[DataFrame]:
        mart_views = {
            mart: spark.table(views.view_name(warehouse, mart)) for mart in tables.MARTS
        }
        return [
            query_fn(mart_views[mart]).selectExpr(
                f"'{stage_label}' AS stage", f"'{question}' AS question", "*"
            )
            for question, (query_fn, mart) in questions.QUESTIONS.items()
        ]

    publish.refresh(warehouse)
    build(warehouse)
    results_before = query_views("before")
    publish.refresh(warehouse)
    return union_all([*results_before, *query_views("after")])


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply new bronze runs and publish only the inserted or updated event mart rows."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, _RAW_AND_SILVER_TABLES)
    if not warehouse.current().last_writes([tables.EVENT_SUMMARY]):
        publish.refresh(warehouse, [tables.EVENT_SUMMARY], gated=False)
    return jobs.refresh_event_mart(warehouse, gated=False)
