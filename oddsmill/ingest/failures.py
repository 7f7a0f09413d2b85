"""Build dead letters for failed or missing entities and compute per-run counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from oddsmill.ingest.responses import EVENTS_ENDPOINT, MARKETS_ENDPOINT
from oddsmill.operators.grouping import sum_by_key

NOT_RETURNED = "not_returned"
DEAD_LETTER_KEY = ("run_id", "entity_type", "entity_id")
# Columns overwritten by a later error for the same entity.
ERROR_DETAIL_COLUMNS = (
    "error_type",
    "error_message",
    "retry_count",
    "attempted_at",
    "last_place",
)


def _is_first_pass() -> Column:
    return col("endpoint") == EVENTS_ENDPOINT


def _filter_known_endpoints(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(col("endpoint").isin(EVENTS_ENDPOINT, MARKETS_ENDPOINT))


def explode_failed_ids(decoded_df: DataFrame) -> DataFrame:
    """Return one error row per id in each permanently failed request."""
    error_message = coalesce(
        concat(lit("transport error: "), "transport_error"),
        when(col("http_status") == 200, "the body is not valid JSON"),
        concat(lit("status "), col("http_status").cast("string")),
        lit("no status"),
    )
    failed_df = _filter_known_endpoints(decoded_df).filter(
        col("is_final") & (col("outcome") != "ok")
    )
    failed_df = failed_df.select(
        "run_id",
        "chunk_no",
        "response_id",
        "requested_ids",
        when(_is_first_pass(), "event").otherwise("market").alias("entity_type"),
        "endpoint",
        col("outcome").alias("error_type"),
        error_message.alias("error_message"),
        "retry_count",
        col("fetched_at").alias("attempted_at"),
    ).dropDuplicates(["response_id"])
    return (
        failed_df.selectExpr("*", "posexplode(requested_ids) AS (position, entity_id)")
        .filter(col("entity_id").isNotNull())
        .withColumn("position", col("position") + 1)
        .drop("requested_ids")
    )


def find_missing_events(decoded_df: DataFrame) -> DataFrame:
    """Find event ids that a run requested but that none of its responses returned.

    `silently_missing` flags ids that were omitted from a successful response.
    """
    is_requested_id = col("position") < col("asked_count")
    all_ids = concat("requested_ids", coalesce("document_ids", array()))
    event_ids_df = (
        decoded_df.filter(_is_first_pass())
        .withColumn("asked_count", size("requested_ids"))
        .select("*", posexplode(all_ids).alias("position", "event_id"))
        .filter(col("event_id").isNotNull())
    )
    coverage_df = event_ids_df.groupBy("run_id", "event_id").agg(
        count_distinct("chunk_no", "batch_no").alias("request_count"),
        bool_or("is_delivery").alias("silently_missing"),
        F.max("fetched_at").alias("attempted_at"),
        bool_and(is_requested_id).alias("only_asked"),
    )
    return coverage_df.filter("only_asked").drop("only_asked")


def build_dead_letters(decoded_df: DataFrame, check_coverage: bool = True) -> DataFrame:
    """Return one row per failed entity and run, with its last error and its first as `root_cause`.

    Coverage errors sort after all request errors, so an event lost in a failed request ends up as
    `not_returned`. Disable `check_coverage` while more responses may still arrive for the runs.
    """
    errors_df = explode_failed_ids(decoded_df).withColumn("is_afterwards", lit(False))
    if check_coverage:
        missing_df = find_missing_events(decoded_df).select(
            "run_id",
            lit("event").alias("entity_type"),
            col("event_id").alias("entity_id"),
            lit(EVENTS_ENDPOINT).alias("endpoint"),
            lit(NOT_RETURNED).alias("error_type"),
            lit("no response of the run holds this event").alias("error_message"),
            lit(0).alias("retry_count"),
            "attempted_at",
            lit(True).alias("is_afterwards"),
        )
        errors_df = errors_df.unionByName(missing_df, allowMissingColumns=True)
    sort_key = struct("is_afterwards", "chunk_no", "response_id", "position")
    initial_columns = dict(
        root_cause=col("error_type"), first_place=sort_key, last_place=sort_key
    )
    return merge_dead_letters(errors_df.withColumns(initial_columns))


def merge_dead_letters(dead_letters_df: DataFrame) -> DataFrame:
    """Merge dead letters into one row per run and entity. The result can be merged again."""
    first_error = min_by(struct("endpoint", "root_cause", "first_place"), "first_place")
    last_error = max_by(struct(*ERROR_DETAIL_COLUMNS), "last_place")
    merged_df = dead_letters_df.groupBy(*DEAD_LETTER_KEY).agg(
        first_error.alias("_first"), last_error.alias("_last")
    )
    return merged_df.select(*DEAD_LETTER_KEY, "_first.*", "_last.*")


def compute_run_counters(decoded_df: DataFrame) -> DataFrame:
    """Count fetched entities, failed entities and markets without a quote for each run.

    Event counts include duplicates; markets count once per chunk and series once per run. An event
    lost in a failed request counts as failed twice: for the request and for never being returned.
    """
    first_pass_df = decoded_df.filter(_is_first_pass())
    events_fetched = when(_is_first_pass(), array_size("document_ids")).alias(
        "events_fetched"
    )
    event_counts_df = (
        decoded_df.select("run_id", "response_id", events_fetched)
        .distinct()
        .drop("response_id")
    )
    series_df = first_pass_df.select("run_id", explode("series_ids")).distinct()

    market_ids = when(_is_first_pass(), col("market_ids")).otherwise(
        col("document_ids")
    )
    market_counts_df = (
        _filter_known_endpoints(decoded_df)
        .withColumn("market_id", explode(market_ids))
        .groupBy("run_id", "chunk_no", "market_id")
        .agg(
            bool_or(_is_first_pass()).cast("int").alias("markets_fetched"),
            bool_and(_is_first_pass()).cast("int").alias("fallback_markets"),
        )
    )
    failure_counts_df = explode_failed_ids(decoded_df).selectExpr(
        "run_id",
        "int(entity_type = 'event') AS events_failed",
        "int(entity_type = 'market') AS markets_failed",
    )
    counter_dfs = [
        event_counts_df,
        series_df.selectExpr("run_id", "1 AS series_fetched"),
        market_counts_df.drop("chunk_no", "market_id"),
        failure_counts_df,
        find_missing_events(decoded_df).selectExpr("run_id", "1 AS events_failed"),
    ]
    return sum_by_key(counter_dfs, ["run_id"])
