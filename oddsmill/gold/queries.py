"""Mart and business queries over the silver tables in a data directory.

Queries that publish write to `warehouse_dir`, or to a new warehouse under the checkpoint directory.
If `data_dir` is a warehouse, the four business questions are answered from its published marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from oddsmill import tables
from oddsmill.functions.measures import total
from oddsmill.gold import leagues, publish, questions, shortlists
from oddsmill.operators.rows import union_all
from oddsmill.sources.folders import open_warehouse, make_table_reader
from oddsmill.sources.warehouse import Warehouse
from oddsmill.tables import (
    SILVER_EVENT_SERIES,
    SILVER_EVENTS,
    SILVER_MARKETS,
    SILVER_SERIES,
)


def _publish_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    *target_marts: tables.Table,
) -> Warehouse:
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, tables.SILVER_TABLES)
    publish.refresh(warehouse, target_marts, gated=False, afresh=True)
    return warehouse


def market_enriched(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the market mart: every market with its event and primary series."""
    mart = tables.MARKET_ENRICHED
    return _publish_marts(spark, data_dir, warehouse_dir, mart).read(mart)


def event_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the event mart: every event with its market counts, volumes and liquidity."""
    mart = tables.EVENT_SUMMARY
    return _publish_marts(spark, data_dir, warehouse_dir, mart).read(mart)


def gold_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish both marts without running ingestion and return their control totals."""
    published = _publish_marts(spark, data_dir, warehouse_dir, *tables.MARTS).current()
    volume_columns = {
        tables.MARKET_ENRICHED: "volume24hr",
        tables.EVENT_SUMMARY: "total_volume24hr",
    }
    return union_all(
        published.read(mart).agg(
            lit(mart.name).alias("mart"),
            count("*").alias("row_count"),
            count_distinct("event_id").alias("event_count"),
            total(column).cast(tables.TOTAL).alias("volume24hr"),
            total("total_volume").cast(tables.TOTAL).alias("total_volume"),
        )
        for mart, column in volume_columns.items()
    )


def _answer_question(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    query_fn, mart = questions.QUESTIONS[name]
    version = Warehouse(spark, data_dir).current()
    if version.number:
        return query_fn(version.read(mart))
    return query_fn(
        shortlists.select_candidate_rows(name, make_table_reader(spark, data_dir))
    )


def top_markets_by_volume24hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 markets by 24-hour volume."""
    return _answer_question(spark, data_dir, "top_markets_by_volume24hr")


def top_events_by_volume24hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 events by 24-hour volume."""
    return _answer_question(spark, data_dir, "top_events_by_volume24hr")


def top_events_by_market_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 events by market count."""
    return _answer_question(spark, data_dir, "top_events_by_market_count")


def most_concentrated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 events whose 24-hour volume is most concentrated in a single market."""
    return _answer_question(spark, data_dir, "most_concentrated_events")


def event_concentration_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's volume concentration and top market, guarding against division by zero."""
    read = make_table_reader(spark, data_dir)
    return questions.compute_event_concentrations(
        read(SILVER_EVENTS), read(SILVER_MARKETS)
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume per league or cup, over all linked events and over primary events only."""
    read = make_table_reader(spark, data_dir)
    return leagues.summarize_series(
        read(SILVER_SERIES), read(SILVER_EVENT_SERIES), read(SILVER_MARKETS)
    )


def series_week_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts, market counts and volume by primary series and match week, with subtotals."""
    read = make_table_reader(spark, data_dir)
    return leagues.rollup_by_series_week(
        read(SILVER_EVENTS), read(SILVER_EVENT_SERIES), read(SILVER_MARKETS)
    )


def top_markets_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 tradable markets in each series by 24-hour volume."""
    read = make_table_reader(spark, data_dir)
    return leagues.hottest_markets(read(SILVER_EVENT_SERIES), read(SILVER_MARKETS))
