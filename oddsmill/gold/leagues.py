"""Marts aggregated by series (a league or cup)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc_nulls_last, grouping, when

from oddsmill.functions.dates import utc_week_start
from oddsmill.functions.measures import zero_if_null, safe_divide, total
from oddsmill.gold.marts import (
    event_time,
    get_primary_series,
    primary_series_id,
    with_market_totals,
)
from oddsmill.gold.questions import TOP_MARKETS_LIMIT
from oddsmill.operators.grouping import sum_by_key
from oddsmill.operators.joins import lookup_join
from oddsmill.operators.ranking import top_k_per_group
from oddsmill.tables import PRICE, TOTAL


def summarize_series(
    series: DataFrame, links: DataFrame, markets: DataFrame
) -> DataFrame:
    """Aggregate volume per series, over all linked events and over primary events only.

    The primary totals count each event only once across series.
    """
    events = links.groupBy("event_id").agg(primary_series_id().alias("primary_id"))
    linked_events = lookup_join(
        links, with_market_totals(events, markets), ["event_id"], spread_by="series_id"
    )
    is_primary = col("series_id") == col("primary_id")
    measures = dict(
        linked_events=count("*"),
        linked_volume24hr=F.sum("total_volume24hr").cast(TOTAL),
        primary_events=count_if(is_primary),
        market_count=F.sum(when(is_primary, col("market_count"))),
        total_volume24hr=F.sum(when(is_primary, col("total_volume24hr"))).cast(TOTAL),
        total_volume=F.sum(when(is_primary, col("total_volume"))).cast(TOTAL),
    )
    per_series = linked_events.groupBy("series_id").agg(
        *(c.alias(name) for name, c in measures.items())
    )
    return (
        series.selectExpr("series_id", "title AS series_title")
        .join(per_series, "series_id", "left")
        .withColumns({name: zero_if_null(name) for name in measures})
    )


def rollup_by_series_week(
    events: DataFrame, links: DataFrame, markets: DataFrame
) -> DataFrame:
    """Roll up totals by primary series and match week, by series, and overall.

    The `level` column identifies each row's aggregation level.
    """
    event_weeks = events.select("event_id", utc_week_start(event_time()).alias("week"))
    event_totals = with_market_totals(event_weeks, markets).join(
        get_primary_series(links), "event_id", "left"
    )
    level = (
        when(grouping("series_id") == 1, "total")
        .when(grouping("week") == 1, "series")
        .otherwise("series_week")
    )
    rollup_df = event_totals.rollup("series_id", "week").agg(
        level.alias("level"),
        count("*").alias("event_count"),
        *(
            total(name).alias(name)
            for name in ("market_count", "total_volume24hr", "total_volume")
        ),
    )
    # A rollup of empty input has no grand total row, so add a placeholder to guarantee one.
    placeholder_total = events.sparkSession.range(1).selectExpr("'total' AS level")
    return sum_by_key(
        [rollup_df, placeholder_total], ["level", "series_id", "week"]
    ).withColumns(
        {name: col(name).cast(TOTAL) for name in ("total_volume24hr", "total_volume")}
    )


def hottest_markets(
    links: DataFrame, markets: DataFrame, k: int = TOP_MARKETS_LIMIT
) -> DataFrame:
    """Return each series' top `k` tradable markets by 24-hour volume, with spread and volume share."""
    tradable = markets.filter("active AND accepting_orders AND NOT closed")
    primary_series = get_primary_series(links)
    series_volumes = (
        tradable.groupBy("event_id")
        .agg(F.sum("volume24hr").alias("event_volume"))
        .join(primary_series, "event_id")
        .groupBy("series_id")
        .agg(F.sum("event_volume").alias("series_volume"))
    )
    series_markets = lookup_join(
        tradable, primary_series, ["event_id"], spread_by="condition_id", how="inner"
    )
    top_markets = top_k_per_group(
        series_markets, "series_id", [desc_nulls_last("volume24hr"), "condition_id"], k
    )

    bid = col("best_bid")
    ask = col("best_ask")
    series_volume = col("series_volume")
    return top_markets.join(series_volumes, "series_id").select(
        *("series_id", "rank", "condition_id", "event_id", "question", "volume24hr"),
        when((bid > 0) & (ask > 0), ask - bid).cast(PRICE).alias("spread"),
        when(series_volume > 0, safe_divide(col("volume24hr"), series_volume)).alias(
            "volume_share"
        ),
    )
