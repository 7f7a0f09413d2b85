"""Reports on the bronze history in a data directory or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmill.history import events, markets
from oddsmill.silver.payloads import EVENTS, MARKETS, snapshots
from oddsmill.sources.folders import make_table_reader
from oddsmill.tables import ETL_RUNS, RAW_EVENTS, RAW_MARKETS


def _read_market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots(MARKETS, make_table_reader(spark, data_dir)(RAW_MARKETS))


def market_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest outcomes, prices and token IDs, one row per outcome."""
    return markets.outcomes(_read_market_snapshots(spark, data_dir))


def stale_market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order snapshots that roll a market back to an older state.

    This happens because the latest run takes precedence regardless of `updated_at`.
    """
    return markets.find_stale_snapshots(_read_market_snapshots(spark, data_dir))


def market_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each market was open, paused, inactive or closed."""
    return markets.build_state_periods(_read_market_snapshots(spark, data_dir))


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the markets added, removed or changed between consecutive runs."""
    return markets.count_changes_by_run(_read_market_snapshots(spark, data_dir))


def price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 open markets per run by absolute price change."""
    return markets.price_movers(_read_market_snapshots(spark, data_dir))


def price_at_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's prices and volume as of kickoff."""
    read = make_table_reader(spark, data_dir)
    return markets.get_snapshots_at_kickoff(
        snapshots(MARKETS, read(RAW_MARKETS)), snapshots(EVENTS, read(RAW_EVENTS))
    )


def incremental_changed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events in each run that were updated since the last successful run."""
    read = make_table_reader(spark, data_dir)
    return events.get_changed_snapshots(read(RAW_EVENTS), read(ETL_RUNS))


def event_concentration_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's 24-hour volume, concentration and rank per run."""
    return events.concentration_by_run(_read_market_snapshots(spark, data_dir))


def neg_risk_price_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the prices of each event's mutually exclusive markets sum to one in each run."""
    read = make_table_reader(spark, data_dir)
    return events.exclusive_price_sums(read(RAW_MARKETS), read(RAW_EVENTS))
