"""Computes only the mart rows needed for a business question, directly from silver.

Used when no mart is published. The top rows are selected from a narrow projection, and only their
IDs are collected, to filter the scans that fetch the remaining columns and the titles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc_nulls_last, lit

from oddsmill.gold import marts
from oddsmill.gold.questions import QUESTIONS, TOP_MARKETS_LIMIT
from oddsmill.operators.ranking import top_k_per_group
from oddsmill.sources.folders import TableReader
from oddsmill.sources.scratch import stage
from oddsmill.tables import (
    MARKET_ENRICHED,
    SILVER_EVENT_SERIES,
    SILVER_EVENTS,
    SILVER_MARKETS,
    SILVER_SERIES,
)

_LABEL_COLUMNS = ("event_title", "series_title", "event_time")


def select_candidate_rows(question: str, read: TableReader) -> DataFrame:
    """Return the top-ranked mart rows for a question, with the columns its query needs."""
    query_fn, mart = QUESTIONS[question]
    event_ids = read(SILVER_EVENTS).select("event_id")
    markets = read(SILVER_MARKETS)
    if mart is MARKET_ENRICHED:
        # Each task keeps only the top k markets per event first, so a hot key cannot skew the join.
        order = [desc_nulls_last("volume24hr"), "condition_id"]
        matched = top_k_per_group(markets, "event_id", order, TOP_MARKETS_LIMIT).join(
            event_ids, "event_id"
        )
        projected = matched.select("condition_id", "event_id", "volume24hr")
        top_rows = projected.orderBy(order).take(TOP_MARKETS_LIMIT)
        top_markets = markets.filter(
            col("condition_id").isin([row.condition_id for row in top_rows])
        )
        return marts.enrich_markets(
            top_markets, _described(read, [row.event_id for row in top_rows])
        )

    unlabelled_events = event_ids.withColumns(dict.fromkeys(_LABEL_COLUMNS, lit(None)))
    top_rows = stage(
        query_fn(marts.summarize_events(markets, unlabelled_events)).drop(
            "rank", *_LABEL_COLUMNS
        )
    )
    return top_rows.join(
        _described(read, [row.event_id for row in top_rows.collect()]), "event_id"
    )


def _described(read: TableReader, event_ids: Sequence[str]) -> DataFrame:
    is_selected = col("event_id").isin(list(event_ids))
    primary_series = broadcast(
        marts.get_primary_series(read(SILVER_EVENT_SERIES).filter(is_selected))
    )
    series_titles = read(SILVER_SERIES).join(primary_series, "series_id")
    series_titles = broadcast(
        series_titles.selectExpr("event_id", "title AS series_title")
    )
    events = (
        marts.get_event_attributes(read)
        .filter(is_selected)
        .join(series_titles, "event_id", "left")
    )
    # IDs are unique, so the limit drops no rows. It only gives the optimizer a small size estimate.
    return events.limit(len(event_ids))
