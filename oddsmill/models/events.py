"""Event models: segmentation by trading activity, and series prediction from titles."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    explode,
    lit,
    lower,
    regexp_replace,
    split,
    stddev_pop,
    transform,
    trim,
    when,
)

from oddsmill.functions.measures import leader, clamped_log1p
from oddsmill.gold.marts import get_primary_series, with_market_totals
from oddsmill.operators.joins import lookup_join
from oddsmill.sources.scratch import stage

NUM_SEGMENTS = 5
SEED = 7
_FEATURES = dict(
    log_markets="market_count",
    log_volume="total_volume",
    log_volume24hr="total_volume24hr",
    log_liquidity="avg_liquidity",
)

TRAIN_BEFORE = datetime(2026, 2, 22, tzinfo=timezone.utc)
# Title delimiter between two teams, or between a tournament and its topic.
_SEPARATOR = r" vs?\.? |:"


def segments(events: DataFrame, markets: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster events that have markets by k-means on standardised log size and trading features."""
    totals = with_market_totals(events.select("event_id"), markets).filter(
        "market_count > 0"
    )
    log_cols = (
        clamped_log1p(col(source)).alias(name) for name, source in _FEATURES.items()
    )
    features = stage(totals.select("event_id", *log_cols))

    stddevs = features.agg(
        *(
            when(F.max(name) > F.min(name), stddev_pop(name)).alias(name)
            for name in _FEATURES
        )
    ).first()
    scaled_cols = [
        col(name) / stddev for name, stddev in stddevs.asDict().items() if stddev
    ]
    if not scaled_cols:
        return features.withColumn("segment", lit(0))

    vectors = features.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(k=k, seed=SEED, maxIter=60, tol=0.01, predictionCol="segment").fit(
        vectors
    )
    return model.transform(vectors).drop("features")


def suggested_series(
    events: DataFrame, links: DataFrame, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict a series for each event outside the training set from the teams in its title.

    Each team is mapped to the most frequent series among its training events, with that series'
    smoothed share as the confidence. The prediction is a confidence-weighted vote of the teams in
    the title. A title with no known team gets a null suggestion.
    """
    is_train = col("series_id").isNotNull() & (col("created_at") < lit(train_before))
    normalised_title = regexp_replace(lower("title"), r"[\s\p{Z}]+", " ")
    teams = array_distinct(
        transform(split(normalised_title, _SEPARATOR), lambda team: trim(team))
    )
    labelled = stage(
        events.join(get_primary_series(links), "event_id", "left").select(
            "event_id",
            "series_id",
            is_train.eqNullSafe(True).alias("is_train"),
            array_remove(teams, "").alias("teams"),
        )
    )
    event_teams = labelled.withColumn("team", explode("teams"))

    # Decimal sums are order-independent, so identical titles always get the same prediction.
    confidence = (F.max("count") / (F.sum("count") + 1)).cast("decimal(10,9)")
    team_series = (
        event_teams.filter("is_train")
        .groupBy("team", "series_id")
        .count()
        .groupBy("team")
        .agg(leader("series_id", "count").alias("home"), confidence.alias("confidence"))
    )
    inference_teams = event_teams.filter("NOT is_train").select("event_id", "team")
    suggestions = (
        lookup_join(
            inference_teams, team_series, ["team"], spread_by="event_id", how="inner"
        )
        .groupBy("event_id", "home")
        .agg(F.sum("confidence").alias("votes"))
        .groupBy("event_id")
        .agg(leader("home", "votes").alias("suggested_series"))
    )
    inference_events = labelled.filter("NOT is_train").selectExpr(
        "event_id", "series_id AS known_series"
    )
    return inference_events.join(suggestions, "event_id", "left")
