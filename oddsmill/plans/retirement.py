"""Delete events that are no longer tracked, to remove their stale metrics from the marts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from oddsmill.gold import publish
from oddsmill.operators.joins import lookup_join
from oddsmill.operators.rows import union_all
from oddsmill.quality import gate
from oddsmill.session import run_concurrently
from oddsmill.silver.build import EVENTS, LINKS, MARKETS, UpsertTarget
from oddsmill.sources.scratch import ScratchSpace, stage
from oddsmill.sources.warehouse import TOMBSTONE_COLUMN, Warehouse
from oddsmill.tables import MONEY


def retire_events(warehouse: Warehouse, tracked_ids: DataFrame) -> DataFrame:
    """Delete the events that are not in `tracked_ids` from silver and gold.

    The delete cascades to their markets and links, but not to series. If the remaining data would
    fail the quality gate, nothing is deleted. Bronze keeps its history, so a rebuild restores the
    events. Returns each deleted row's `table_name`, `event_id`, `entity_id` and, for markets,
    `volume24hr`.
    """
    spark = warehouse.spark
    with warehouse.transaction() as txn, ScratchSpace(spark) as scratch:
        distinct_ids = (
            tracked_ids.select("event_id").filter("event_id != ''").distinct()
        )
        existing_ids = txn.read(EVENTS.table).select("event_id")
        retired_ids, retired_count = scratch.stage_counted(
            existing_ids.join(distinct_ids, "event_id", "left_anti")
        )

        def delete_retired_rows(target: UpsertTarget) -> DataFrame:
            table = target.table
            candidate_keys = scratch.stage(
                txn.candidates(table, retired_ids).select(*table.key)
            )
            df = txn.read(table, keys=candidate_keys)
            df = scratch.stage(
                lookup_join(df, retired_ids, ["event_id"], table.key[-1], how="inner")
            )
            if retired_count:
                txn.patch(table, df.withColumn(TOMBSTONE_COLUMN, lit(True)))
            return df.selectExpr(
                f"'{target.label}' AS table_name",
                "event_id",
                f"{table.key[-1]} AS entity_id",
                (
                    "volume24hr"
                    if target is MARKETS
                    else f"CAST(NULL AS {MONEY}) AS volume24hr"
                ),
            )

        deleted_dfs = run_concurrently(
            spark,
            *(
                partial(delete_retired_rows, target)
                for target in (EVENTS, MARKETS, LINKS)
            ),
        )
        gate.enforce_checks(txn.read)
        report_df = stage(union_all(deleted_dfs))
    publish.refresh(warehouse)
    return report_df
