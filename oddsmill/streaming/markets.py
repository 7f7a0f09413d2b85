"""Streaming jobs that consume bronze market rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.functions.dates import utc_now
from oddsmill.gold.marts import market_aggregates
from oddsmill.operators.grouping import keep_last
from oddsmill.operators.upsert import compute_diff
from oddsmill.session import run_concurrently
from oddsmill.silver import build, payloads
from oddsmill.sources.scratch import ScratchSpace
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming.feed import Feed
from oddsmill.tables import MONEY, QUARANTINE, RAW_MARKETS, TOTAL, Table

LATEST_MARKETS = Table(
    "streaming",
    "latest_markets",
    ("market_id",),
    dict(
        market_id="string",
        run_id="string",
        row_id="bigint",
        event_id="string",
        active="boolean",
        closed="boolean",
        accepting_orders="boolean",
        volume24hr=MONEY,
        volume=MONEY,
    ),
)

EVENT_TOTALS = Table(
    "streaming",
    "event_totals",
    ("event_id",),
    dict(
        event_id="string",
        market_count="bigint",
        active_market_count="bigint",
        accepting_orders_count="bigint",
        total_volume24hr=TOTAL,
        total_volume=TOTAL,
        max_volume24hr=MONEY,
        last_run="string",
    ),
)


def keep_silver_current(warehouse: Warehouse, feed: Feed) -> None:
    """Upsert each micro-batch of bronze markets into `silver_markets`."""
    feed.drain_into(warehouse, feed.read(RAW_MARKETS), upsert_batch)


def upsert_batch(warehouse: Warehouse, raw_markets: DataFrame) -> None:
    """Upsert bronze markets into silver, writing only changed rows and quarantining unparseable ones."""
    spark, now = warehouse.spark, utc_now()
    with warehouse.transaction() as txn, ScratchSpace(spark) as scratch:
        typed_df = scratch.stage(payloads.typed(payloads.MARKETS, raw_markets))
        run_concurrently(
            spark,
            partial(
                build.upsert,
                txn,
                scratch,
                build.MARKETS,
                build.MARKETS.history(typed_df),
                now,
            ),
            partial(
                txn.patch, QUARANTINE, build.quarantined({payloads.MARKETS: typed_df})
            ),
        )


def keep_totals_current(warehouse: Warehouse, feed: Feed) -> None:
    """Incrementally update `event_totals` from each market's latest snapshot.

    A maximum cannot be retracted when a market's volume drops or it moves to another event, so the
    events affected by a batch are re-aggregated from `latest_markets`. Other events are unchanged.
    """
    feed.drain_into(warehouse, feed.read(RAW_MARKETS), _publish_totals)


def _publish_totals(warehouse: Warehouse, raw_markets: DataFrame) -> None:
    aggregates = market_aggregates() | dict(last_run=F.max("run_id"))
    agg_exprs = [
        aggregates[name].alias(name)
        for name in EVENT_TOTALS.columns
        if name in aggregates
    ]
    snapshots_df = payloads.snapshots(payloads.MARKETS, raw_markets)
    with warehouse.transaction() as txn, ScratchSpace(warehouse.spark) as scratch:
        incoming_df = scratch.stage(snapshots_df.selectExpr(*LATEST_MARKETS.columns))
        existing_df = scratch.stage(
            txn.read(LATEST_MARKETS, keys=incoming_df.select("market_id"))
        )
        latest_df = keep_last(
            incoming_df.union(existing_df), LATEST_MARKETS.key, ["run_id", "row_id"]
        )
        affected_events_df, _ = run_concurrently(
            warehouse.spark,
            partial(
                scratch.stage,
                incoming_df.union(existing_df).select("event_id").distinct(),
            ),
            partial(
                txn.patch,
                LATEST_MARKETS,
                compute_diff(existing_df, latest_df, LATEST_MARKETS.key),
            ),
        )

        market_ids_df = scratch.stage(
            txn.candidates(LATEST_MARKETS, affected_events_df).select("market_id")
        )
        new_df = (
            txn.read(LATEST_MARKETS, keys=market_ids_df)
            .groupBy("event_id")
            .agg(*agg_exprs)
        )
        old_df = txn.read(EVENT_TOTALS, keys=affected_events_df)
        txn.patch(
            EVENT_TOTALS,
            compute_diff(
                old_df, new_df.join(affected_events_df, "event_id"), ["event_id"]
            ),
        )
