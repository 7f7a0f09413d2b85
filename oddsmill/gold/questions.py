"""Queries for the business questions. Ties are broken by ascending ID for deterministic results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last

from oddsmill.functions.measures import leader, zero_if_null, percent
from oddsmill.gold.marts import with_market_totals
from oddsmill.operators.ranking import top_k
from oddsmill.operators.rows import union_all
from oddsmill.tables import EVENT_SUMMARY, MARKET_ENRICHED, TOTAL

# Row limits for the published rankings.
TOP_MARKETS_LIMIT = 25
TOP_EVENTS_LIMIT = 20

_EVENT_COLUMNS = ("event_id", "event_title", "series_title", "event_time")
_COUNT_COLUMNS = ("market_count", "active_market_count", "accepting_orders_count")
_VOLUME_COLUMNS = ("total_volume24hr", "total_volume")


def concentration_percent() -> Column:
    """Return the top market's share of an event's 24-hour volume, as a percentage."""
    return percent(col("max_volume24hr"), col("total_volume24hr"))


def top_markets(market_enriched: DataFrame, k: int = TOP_MARKETS_LIMIT) -> DataFrame:
    """Return the top `k` markets by 24-hour volume."""
    markets = market_enriched.selectExpr(
        *(
            "condition_id",
            "market_question",
            "event_title",
            "series_title",
            "event_time",
        ),
        *(
            "volume24hr",
            "total_volume",
            "liquidity",
            "last_trade_price",
            "best_bid",
            "best_ask",
        ),
        *("active", "closed", "accepting_orders"),
    )
    return top_k(markets, [desc_nulls_last("volume24hr"), "condition_id"], k)


def top_events_by_volume(
    event_summary: DataFrame, k: int = TOP_EVENTS_LIMIT
) -> DataFrame:
    """Return the top `k` events by 24-hour volume."""
    events = event_summary.selectExpr(
        *_EVENT_COLUMNS, *_VOLUME_COLUMNS, "avg_liquidity", *_COUNT_COLUMNS
    )
    return top_k(events, [desc("total_volume24hr"), "event_id"], k)


def top_events_by_markets(
    event_summary: DataFrame, k: int = TOP_EVENTS_LIMIT
) -> DataFrame:
    """Return the top `k` events by market count."""
    events = event_summary.selectExpr(
        *_EVENT_COLUMNS, *_COUNT_COLUMNS, *_VOLUME_COLUMNS
    )
    return top_k(events, [desc("market_count"), "event_id"], k)


def most_concentrated(event_summary: DataFrame, k: int = TOP_EVENTS_LIMIT) -> DataFrame:
    """Return the top `k` events by volume concentration, excluding those with no 24-hour volume."""
    events = event_summary.filter("total_volume24hr > 0").select(
        *_EVENT_COLUMNS,
        "market_count",
        "total_volume24hr",
        "max_volume24hr",
        concentration_percent().alias("concentration_pct"),
    )
    return top_k(events, [desc("concentration_pct"), "event_id"], k)


# Maps each question name to its query function and source mart.
QUESTIONS = {
    "top_markets_by_volume24hr": (top_markets, MARKET_ENRICHED),
    "top_events_by_volume24hr": (top_events_by_volume, EVENT_SUMMARY),
    "top_events_by_market_count": (top_events_by_markets, EVENT_SUMMARY),
    "most_concentrated_events": (most_concentrated, EVENT_SUMMARY),
}


def compute_event_concentrations(events: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute each event's volume concentration (0 if it has no volume) and its top market."""
    top_market = leader("condition_id", "volume24hr")
    return with_market_totals(
        events.select("event_id"), markets, top_condition_id=top_market
    ).select(
        "event_id",
        "market_count",
        "total_volume24hr",
        "max_volume24hr",
        zero_if_null(concentration_percent()).alias("concentration_pct"),
        "top_condition_id",
    )


def report(market_enriched: DataFrame, event_summary: DataFrame) -> DataFrame:
    """Union the results of all four business questions into one DataFrame."""
    market_cols = ("condition_id", "market_question")
    event_cols = ("event_id", "event_title")
    results = {
        "top_markets": (top_markets(market_enriched), *market_cols, "volume24hr"),
        "top_events_volume": (
            top_events_by_volume(event_summary),
            *event_cols,
            "total_volume24hr",
        ),
        "top_events_markets": (
            top_events_by_markets(event_summary),
            *event_cols,
            "market_count",
        ),
        "most_concentrated": (
            most_concentrated(event_summary),
            *event_cols,
            "concentration_pct",
        ),
    }
    return union_all(
        df.selectExpr(
            f"'{question}' AS question",
            "rank",
            f"{key} AS entity_id",
            f"{label} AS label",
            f"CAST({measure} AS {TOTAL}) AS measure",
        )
        for question, (df, key, label, measure) in results.items()
    )
