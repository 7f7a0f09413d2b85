"""Audits that detect silent discrepancies between the warehouse and the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    sort_array,
    when,
)

from oddsmill.functions import casts
from oddsmill.functions.measures import zero_if_null, safe_divide
from oddsmill.operators.grouping import keep_last
from oddsmill.operators.joins import lookup_join
from oddsmill.operators.rows import spread, union_all
from oddsmill.silver import payloads
from oddsmill.silver.build import UpsertTarget
from oddsmill.tables import TOTAL


def find_multiple_primary_series(links: DataFrame, markets: DataFrame) -> DataFrame:
    """Find events with multiple primary series, and the rows and volume that join fan-out would add."""
    primary_links = links.filter("is_primary")
    multi_primary_events = primary_links.groupBy("event_id").count().filter("count > 1")
    conflicting_links = lookup_join(
        primary_links,
        multi_primary_events,
        ["event_id"],
        spread_by="series_id",
        how="inner",
    )
    series_per_event = conflicting_links.groupBy("event_id").agg(
        sort_array(collect_list("series_id")).alias("series_ids"),
        count("*").alias("primary_count"),
    )
    market_totals = markets.groupBy("event_id").agg(
        count("*").alias("markets"), F.sum("volume24hr").alias("volume")
    )
    extra_matches = col("primary_count") - 1
    return series_per_event.join(market_totals, "event_id", "left").select(
        *series_per_event.columns,
        zero_if_null("markets").alias("market_count"),
        (zero_if_null("markets") * extra_matches).alias("extra_rows"),
        (zero_if_null("volume") * extra_matches).cast(TOTAL).alias("extra_volume24hr"),
    )


def find_frozen_column_drift(
    target: UpsertTarget, raw_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Find existing rows whose frozen columns no longer match the latest source payload."""
    (key,) = target.table.key
    history_df = target.history(payloads.typed(target.entity, raw_df))
    latest_df = keep_last(
        history_df.select(key, "source", *target.frozen), [key], ["source"]
    )
    drift_exprs = (
        f"if(old.{c} <=> new.{c}, NULL, '{c}')" for c in sorted(target.frozen)
    )
    return (
        existing_df.alias("old")
        .join(latest_df.alias("new"), key)
        .selectExpr(
            f"'{target.label}' AS table_name",
            f"{key} AS entity_id",
            "source.run_id AS run_id",
            f"array_compact(array({', '.join(drift_exprs)})) AS stale_columns",
        )
        .filter("size(stale_columns) > 0")
    )


def find_multi_parent_markets(raw_markets: DataFrame) -> DataFrame:
    """Find bronze markets linked to more than one event, via the `event_id` column or the payload."""
    fields = dict(named=payloads.MARKETS.fields["event_id"])
    parsed_df = payloads.extract_fields(spread(raw_markets, "market_id"), fields)
    payload_event_id = casts.null_if_empty(col("named"))
    is_mismatch = payload_event_id != col("event_id")
    parent_ids = array_union(collect_set("event_id"), collect_set(payload_event_id))
    return (
        parsed_df.groupBy("market_id")
        .agg(
            sort_array(parent_ids).alias("event_ids"),
            count("*").alias("run_count"),
            count_if(is_mismatch).alias("split_runs"),
            F.min(when(is_mismatch, col("run_id"))).alias("first_split_run"),
        )
        .filter("size(event_ids) > 1")
    )


def reconcile_volumes(events: DataFrame, markets: DataFrame) -> DataFrame:
    """Compare each event's reported volume with the total volume of its markets."""
    market_totals = markets.groupBy("event_id").agg(F.sum("volume").alias("summed"))
    reported_volume = col("volume")
    market_volume = zero_if_null("summed")
    return events.join(market_totals, "event_id", "left").select(
        "event_id",
        "neg_risk",
        reported_volume.alias("reported_volume"),
        market_volume.alias("market_volume"),
        (market_volume - reported_volume).cast(TOTAL).alias("difference"),
        when(reported_volume > 0, safe_divide(market_volume, reported_volume)).alias(
            "overcount_ratio"
        ),
    )


def compute_event_coverage(
    tracked_ids: DataFrame, raw_events: DataFrame, errors: DataFrame, events: DataFrame
) -> DataFrame:
    """Classify each tracked event's ingestion status as fetched, failing, silver_only or unseen."""
    occurrence_dfs = [
        tracked_ids.filter("event_id != ''").selectExpr("event_id", "1 AS listed"),
        raw_events.selectExpr("event_id", "run_id"),
        errors.filter("entity_type = 'event'").selectExpr(
            "entity_id AS event_id", "1 AS failed"
        ),
        events.selectExpr("event_id", "1 AS stored"),
    ]
    coverage = (
        when(col("bronze_runs") > 0, "fetched")
        .when(col("error_runs") > 0, "failing")
        .when(col("in_silver"), "silver_only")
        .otherwise("unseen")
    )
    return (
        union_all(occurrence_dfs)
        .groupBy("event_id")
        .agg(
            count("listed").alias("times_listed"),
            count("run_id").alias("bronze_runs"),
            F.max("run_id").alias("last_bronze_run"),
            count("failed").alias("error_runs"),
            (count("stored") > 0).alias("in_silver"),
        )
        .filter("times_listed > 0")
        .withColumn("coverage", coverage)
    )
