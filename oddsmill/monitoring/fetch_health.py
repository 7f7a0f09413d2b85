"""Fetch health metrics: alerts, retries and dead-letter recovery.

An entity has at most one bronze row and one dead letter per run, so a window partitioned by entity
is bounded by the number of runs, regardless of table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    dense_rank,
    lead,
    max_by,
    row_number,
    size,
    struct,
    when,
)

from oddsmill.functions.measures import safe_divide
from oddsmill.ingest.id_list import REQUEST_BATCH_SIZE
from oddsmill.ingest.responses import EVENTS_ENDPOINT, MARKETS_ENDPOINT
from oddsmill.operators.grouping import keep_last, sum_by_key
from oddsmill.operators.joins import lookup_join
from oddsmill.operators.ranking import split_into_batches
from oddsmill.sources.scratch import stage

# A failure rate above this threshold raises an alert.
FAILURE_RATE_THRESHOLD = 0.10

_ENTITY_KEY = ["entity_type", "entity_id"]


def compute_failure_rates(
    raw_events: DataFrame, errors: DataFrame, threshold: float = FAILURE_RATE_THRESHOLD
) -> DataFrame:
    """Compute the fraction of dead-lettered events per run and flag runs above `threshold`."""
    event_errors = errors.filter("entity_type = 'event'").select("run_id", "entity_id")
    attempted = raw_events.select("run_id", "event_id").union(event_errors).distinct()
    counts = [
        attempted.selectExpr("run_id", "1 AS attempted_events"),
        errors.selectExpr(
            "run_id",
            "int(entity_type = 'event') AS failed_events",
            "int(entity_type = 'market') AS failed_markets",
        ),
    ]
    failure_rate = safe_divide(col("failed_events"), col("attempted_events"))
    return sum_by_key(counts, ["run_id"]).withColumns(
        {
            "failure_share": failure_rate,
            "alert": (failure_rate > threshold).eqNullSafe(True),
        }
    )


def get_loaded_entities(raw_events: DataFrame, raw_markets: DataFrame) -> DataFrame:
    """Return the events and markets in bronze, using the dead-letter table's key columns."""
    events = raw_events.selectExpr("'event'", "event_id", "run_id")
    markets = raw_markets.selectExpr("'market'", "market_id", "run_id")
    return events.union(markets).toDF(*_ENTITY_KEY, "run_id")


def count_failures_by_type(errors: DataFrame, loaded: DataFrame) -> DataFrame:
    """Count dead letters by run and type, including those loaded anyway or recovered later."""
    entity_run_key = [*_ENTITY_KEY, "run_id"]
    status_counts = sum_by_key(
        [
            errors.selectExpr(*entity_run_key, "1 AS failed"),
            loaded.join(errors, _ENTITY_KEY, "left_semi").selectExpr(
                *entity_run_key, "1 AS loaded"
            ),
        ],
        entity_run_key,
    )
    clean_run_id = when((col("loaded") > 0) & (col("failed") == 0), col("run_id"))
    outcomes = status_counts.withColumn(
        "last_clean", F.max(clean_run_id).over(Window.partitionBy(*_ENTITY_KEY))
    )
    return (
        errors.join(outcomes.filter("failed > 0"), entity_run_key)
        .groupBy("run_id", "entity_type", "error_type")
        .agg(
            count("*").alias("failures"),
            F.sum("retry_count").alias("total_retries"),
            F.max("retry_count").alias("max_retries"),
            count_if(col("loaded") > 0).alias("loaded_anyway"),
            count_if(col("last_clean") > col("run_id")).alias("recovered_later"),
        )
    )


def compute_retry_stats(decoded: DataFrame) -> DataFrame:
    """Count retries, rate-limited attempts and undelivered requests per run and endpoint."""
    request_key = ("run_id", "endpoint", "chunk_no", "batch_no")
    attempts = decoded.select(
        *request_key, "attempt", "response_id", "is_delivery", "http_status"
    )
    requests = (
        attempts.distinct()
        .groupBy(*request_key)
        .agg(
            count("*").alias("attempts"),
            count_if(col("http_status") == 429).alias("rate_limited"),
            F.max(struct("attempt", "response_id", "is_delivery")).alias("last"),
        )
    )
    was_retried = col("last.attempt") > 0
    was_delivered = col("last.is_delivery")
    return requests.groupBy("run_id", "endpoint").agg(
        count("*").alias("requests"),
        F.sum("attempts").alias("attempts"),
        F.sum("rate_limited").alias("rate_limited"),
        count_if(was_retried).alias("retried"),
        count_if(was_retried & was_delivered).alias("saved_by_retry"),
        count_if(~was_delivered).alias("undelivered"),
    )


def build_retry_plan(
    errors: DataFrame, loaded: DataFrame, batch_size: int = REQUEST_BATCH_SIZE
) -> DataFrame:
    """Batch retries for entities whose latest failure is not a 404 and that no later run loaded."""
    retryable = errors.filter("entity_type IN ('event', 'market')")
    latest_errors = keep_last(
        retryable.select(*_ENTITY_KEY, "run_id", "row_id", "error_type"),
        _ENTITY_KEY,
        ["run_id", "row_id"],
    ).filter("error_type != '404'")
    last_loaded = (
        loaded.join(retryable, _ENTITY_KEY, "left_semi")
        .groupBy(*_ENTITY_KEY)
        .agg(F.max("run_id").alias("last_loaded"))
    )
    to_retry = latest_errors.join(last_loaded, _ENTITY_KEY, "left").filter(
        "(last_loaded > run_id) IS NOT TRUE"
    )

    batches = split_into_batches(
        to_retry.select(_ENTITY_KEY),
        "entity_id",
        ["entity_id"],
        batch_size,
        _ENTITY_KEY[:1],
    )
    endpoint = when(col("entity_type") == "event", EVENTS_ENDPOINT).otherwise(
        MARKETS_ENDPOINT
    )
    return batches.select(
        "entity_type",
        "batch_no",
        endpoint.alias("endpoint"),
        col("members").alias("entity_ids"),
        size("members").alias("request_limit"),
    )


def find_failure_streaks(errors: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find each entity's streaks of consecutive failed runs, ignoring runs with no dead letters."""
    run_window = Window.orderBy("run_id")
    numbered_runs = stage(
        errors.select("run_id")
        .distinct()
        .withColumn("run_no", row_number().over(run_window))
        .withColumn("is_newest", lead("run_id").over(run_window).isNull())
    )
    failure_rank = dense_rank().over(Window.partitionBy(*_ENTITY_KEY).orderBy("run_id"))
    return (
        lookup_join(errors, numbered_runs, ["run_id"], spread_by="entity_id")
        .withColumn("runs_spared", col("run_no") - failure_rank)
        .groupBy(*_ENTITY_KEY, "runs_spared")
        .agg(
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
            (F.max("run_no") - F.min("run_no") + 1).cast("bigint").alias("run_count"),
            max_by("error_type", struct("run_id", "row_id")).alias("last_error_type"),
            bool_or("is_newest").alias("ongoing"),
        )
        .filter(col("run_count") >= min_runs)
        .drop("runs_spared")
    )
