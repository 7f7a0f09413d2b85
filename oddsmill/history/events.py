"""Per-run analyses of event snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, when

from oddsmill.functions.measures import leader
from oddsmill.gold.questions import concentration_percent
from oddsmill.monitoring.ledger import compute_high_water_marks
from oddsmill.operators.joins import lookup_join
from oddsmill.operators.ranking import add_row_numbers
from oddsmill.silver.payloads import EVENTS, MARKETS, snapshots, typed
from oddsmill.sources.scratch import stage
from oddsmill.tables import MONEY, TOTAL


def get_changed_snapshots(raw_events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the event snapshots an incremental load must process, each with a `reason` code."""
    high_water_marks = stage(compute_high_water_marks(ledger, raw_events))
    high_water_mark = col("high_water_mark")
    updated_at = col("updated_at")
    reason = (
        when(high_water_mark.isNull(), "no_mark")
        .when(updated_at.isNull(), "undated")
        .when(updated_at > high_water_mark, "changed")
    )
    return (
        lookup_join(
            snapshots(EVENTS, raw_events),
            high_water_marks,
            ["run_id"],
            spread_by="event_id",
        )
        .select(
            "run_id", "event_id", updated_at, high_water_mark, reason.alias("reason")
        )
        .filter("reason IS NOT NULL")
    )


def concentration_by_run(market_snapshots: DataFrame) -> DataFrame:
    """Compute each event's 24-hour volume per run, with its concentration, change and rank."""
    volume = col("total_volume24hr")
    previous_volume = lag(volume).over(Window.partitionBy("event_id").orderBy("run_id"))
    totals = (
        market_snapshots.groupBy("run_id", "event_id")
        .agg(
            count("*").alias("market_count"),
            F.sum("volume24hr").alias("total_volume24hr"),
            F.max("volume24hr").alias("max_volume24hr"),
            leader("market_id", "volume24hr").alias("top_market_id"),
        )
        .withColumn("concentration_pct", when(volume > 0, concentration_percent()))
        .withColumn("volume24hr_change", (volume - previous_volume).cast(TOTAL))
    )
    # Avoid a rank window, which would sort a whole run in one task. Ties share the minimum rank.
    numbered = add_row_numbers(totals, [volume.desc(), "event_id"], group=["run_id"])
    rank_keys = ["run_id", "total_volume24hr"]
    ranks = numbered.groupBy(rank_keys).agg((F.min("row_no") + 1).alias("volume_rank"))
    return lookup_join(numbered, ranks, rank_keys, spread_by="event_id").select(
        *totals.columns, "volume_rank"
    )


def exclusive_price_sums(raw_markets: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Check whether the prices of mutually exclusive markets sum to one, per run and event.

    A bid sum above one or an ask sum below one is an arbitrage, but only if every market is priced.
    """
    join_keys = ["run_id", "event_id"]
    is_priced = expr("readable AND NOT closed AND best_bid > 0 AND best_ask > 0")
    price_sums = (
        typed(MARKETS, raw_markets)
        .groupBy("run_id", col("listed_event_id").alias("event_id"))
        .agg(
            count_if(is_priced).alias("priced_markets"),
            count_if(~is_priced).alias("other_markets"),
            F.sum(when(is_priced, col("best_bid"))).cast(MONEY).alias("bid_sum"),
            F.sum(when(is_priced, col("best_ask"))).cast(MONEY).alias("ask_sum"),
        )
        .filter("priced_markets >= 2")
    )
    verdict = (
        when(col("other_markets") > 0, "incomplete")
        .when(col("bid_sum") > 1, "bids_above_one")
        .when(col("ask_sum") < 1, "asks_below_one")
        .otherwise("consistent")
    )
    neg_risk_events = snapshots(EVENTS, raw_events).filter("neg_risk").select(join_keys)
    return price_sums.join(neg_risk_events, join_keys).withColumn("verdict", verdict)
