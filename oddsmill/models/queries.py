"""Entry points that train and apply models on the tables in a data folder or warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmill.models import events, groups, opening_prices, trading
from oddsmill.silver.payloads import MARKETS, snapshots, typed
from oddsmill.sources.folders import make_table_reader
from oddsmill.tables import (
    RAW_MARKETS,
    SILVER_EVENT_SERIES,
    SILVER_EVENTS,
    SILVER_MARKETS,
    SILVER_SERIES,
)


def linked_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group leagues and cups that are linked by shared events, directly or transitively."""
    read_table = make_table_reader(spark, data_dir)
    return groups.group_linked_series(
        read_table(SILVER_SERIES), read_table(SILVER_EVENT_SERIES)
    )


def market_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve market and condition ids into groups, handling late, changed and shared keys."""
    read_table = make_table_reader(spark, data_dir)
    return groups.resolve_market_identities(
        typed(MARKETS, read_table(RAW_MARKETS)), read_table(SILVER_MARKETS)
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate opponent-adjusted team strengths from match opening prices."""
    read_table = make_table_reader(spark, data_dir)
    return opening_prices.estimate_team_strengths(
        read_table(SILVER_EVENTS), read_table(SILVER_MARKETS)
    )


def outcome_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each market's probability using settled markets' opening prices and outcomes."""
    return opening_prices.calibrate_probabilities(
        make_table_reader(spark, data_dir)(SILVER_MARKETS)
    )


def volume24hr_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's predicted and actual 24-hour volume for the two latest runs."""
    return trading.forecast_volume(
        snapshots(MARKETS, make_table_reader(spark, data_dir)(RAW_MARKETS))
    )


def market_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every market snapshot for anomalous changes in volume, price or liquidity."""
    return trading.score_anomalies(
        snapshots(MARKETS, make_table_reader(spark, data_dir)(RAW_MARKETS))
    )


def event_trading_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events into five segments by size, volume and liquidity."""
    read_table = make_table_reader(spark, data_dir)
    return events.segments(read_table(SILVER_EVENTS), read_table(SILVER_MARKETS))


def series_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a league for recent and unlinked events, training on older events' titles."""
    read_table = make_table_reader(spark, data_dir)
    return events.suggested_series(
        read_table(SILVER_EVENTS), read_table(SILVER_EVENT_SERIES)
    )
