"""Streaming refresh of the gold layer from bronze rows, run independently of ingestion."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from oddsmill.functions.dates import utc_now
from oddsmill.gold import publish
from oddsmill.operators.rows import union_all
from oddsmill.session import run_concurrently
from oddsmill.silver import build, payloads
from oddsmill.silver.payloads import ENTITIES, Entity
from oddsmill.sources.scratch import ScratchSpace
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming.feed import Feed
from oddsmill.tables import QUARANTINE, RAW_TABLES


def keep_fresh(warehouse: Warehouse, feed: Feed) -> None:
    """Upsert new rows from the three bronze tables into silver, refreshing the marts after each batch.

    Mid-stream, a failed quality gate only skips the gold refresh. At the end of the input it raises
    `QualityError`. Set `feed.interval`, for example to "15 minutes", to keep the job running.
    """
    publish.refresh_if_checks_pass(warehouse)
    rows = union_all(
        feed.read(raw).withColumn("table_name", lit(raw.name)) for raw in RAW_TABLES
    )
    feed.drain_into(warehouse, rows, _write_batch)
    if not feed.more_to_come:
        publish.refresh(warehouse)


def _write_batch(warehouse: Warehouse, rows: DataFrame) -> None:
    spark, now = warehouse.spark, utc_now()
    with warehouse.transaction() as txn, ScratchSpace(spark) as scratch:

        def parse_and_stage(entity: Entity) -> DataFrame:
            entity_df = rows.filter(col("table_name") == entity.raw.name)
            return scratch.stage(payloads.typed(entity, entity_df))

        def upsert(target: build.UpsertTarget) -> None:
            build.upsert(
                txn, scratch, target, target.history(typed_dfs[target.entity]), now
            )

        typed_dfs = dict(
            zip(
                ENTITIES,
                run_concurrently(
                    spark, *(partial(parse_and_stage, e) for e in ENTITIES)
                ),
            )
        )
        run_concurrently(
            spark,
            *(partial(upsert, target) for target in build.TARGETS),
            partial(txn.patch, QUARANTINE, build.quarantined(typed_dfs)),
        )
    publish.refresh_if_checks_pass(warehouse)
