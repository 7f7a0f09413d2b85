"""Transformations that build the market-level and event-level marts from the silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from oddsmill import tables
from oddsmill.functions.measures import zero_if_null, safe_divide
from oddsmill.operators.joins import lookup_join
from oddsmill.sources.folders import TableReader

# Non-key columns needed from each table to derive event attributes and market aggregates.
EVENT_INPUT_COLUMNS = {
    tables.SILVER_SERIES: ("title",),
    tables.SILVER_EVENTS: (
        "title",
        "game_start_time",
        "end_date",
        "neg_risk",
        "series_slug",
    ),
    tables.SILVER_EVENT_SERIES: ("is_primary",),
    tables.SILVER_MARKETS: (
        "event_id",
        "active",
        "closed",
        "accepting_orders",
        "volume24hr",
        "volume",
        "liquidity",
    ),
}


def primary_series_id() -> Column:
    """Return an aggregate that selects a single primary series from an event's links.

    Links are retained after the source drops them, so an event can have several primary links.
    The smallest ID is used, since joining them all would duplicate the event's markets.
    """
    return F.min(when(col("is_primary"), col("series_id")))


def get_primary_series(links: DataFrame) -> DataFrame:
    """Return the primary `series_id` of each event that has one."""
    return (
        links.filter("is_primary")
        .groupBy("event_id")
        .agg(primary_series_id().alias("series_id"))
    )


def event_time() -> Column:
    """Return the event's kickoff time, falling back to its settlement date."""
    return coalesce("game_start_time", "end_date")


def market_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions for a group of markets. Flag counts exclude null flags."""
    return dict(
        market_count=count("*"),
        active_market_count=count_if(col("active") & ~col("closed")),
        accepting_orders_count=count_if("accepting_orders"),
        total_volume24hr=F.sum("volume24hr"),
        total_volume=F.sum("volume"),
        avg_liquidity=safe_divide(F.sum("liquidity"), count("liquidity")),
        max_volume24hr=F.max("volume24hr"),
        max_liquidity=F.max("liquidity"),
    )


def with_market_totals(
    events: DataFrame, markets: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Add each event's market aggregates, defaulting to 0, and any `extra_aggs`, which may be null.

    Markets are aggregated before the join, so an event with many markets does not cause skew.
    """
    aggs = market_aggregates()
    per_event = markets.groupBy("event_id").agg(
        *(c.alias(n) for n, c in (aggs | extra_aggs).items())
    )
    joined = events.join(per_event, "event_id", "left")
    return joined.withColumns({name: zero_if_null(name) for name in aggs})


def get_event_attributes(read: TableReader) -> DataFrame:
    """Select the event attributes used by the marts, excluding the series title."""
    return read(tables.SILVER_EVENTS).select(
        "event_id",
        col("title").alias("event_title"),
        event_time().alias("event_time"),
        "neg_risk",
        "series_slug",
    )


def get_events_with_series(read: TableReader) -> DataFrame:
    """Return each event's attributes joined with the title of its primary series."""
    series = read(tables.SILVER_SERIES).selectExpr("series_id", "title AS series_title")
    primary_series = get_primary_series(read(tables.SILVER_EVENT_SERIES))
    series_titles = lookup_join(
        primary_series, series, ["series_id"], spread_by="event_id", how="inner"
    )
    return get_event_attributes(read).join(
        series_titles.drop("series_id"), "event_id", "left"
    )


def enrich_markets(markets: DataFrame, events: DataFrame) -> DataFrame:
    """Build market mart rows by joining markets to event attributes, dropping unmatched markets."""
    return (
        lookup_join(
            markets.drop("neg_risk"), events, ["event_id"], "condition_id", how="inner"
        )
        .withColumn("event_time", coalesce("game_start_time", "event_time"))
        .withColumnsRenamed({"question": "market_question", "volume": "total_volume"})
        .selectExpr(*tables.MARKET_ENRICHED.columns)
    )


def summarize_events(markets: DataFrame, events: DataFrame) -> DataFrame:
    """Build event mart rows for `events`. `markets` must include every market of those events."""
    return with_market_totals(events, markets).selectExpr(*tables.EVENT_SUMMARY.columns)


def market_enriched(read: TableReader) -> DataFrame:
    """Build the market mart: each market with a known event, plus that event and its primary series."""
    return enrich_markets(read(tables.SILVER_MARKETS), get_events_with_series(read))


def event_summary(read: TableReader) -> DataFrame:
    """Build the event mart: each event with its market counts, volumes and liquidity."""
    return summarize_events(read(tables.SILVER_MARKETS), get_events_with_series(read))


MART_BUILDERS = {
    tables.MARKET_ENRICHED: market_enriched,
    tables.EVENT_SUMMARY: event_summary,
}
