"""Decode landed HTTP responses.

A run fetches in two passes: `/events` returns events with their markets and series nested, and
`/markets` returns fresh trading metrics (quotes) for those markets. Every attempt lands as a row
at least once; rows that share a `response_id` are duplicates. They are not deduplicated here,
because that would shuffle every body. Downstream steps are either unaffected by duplicates or drop
them once the rows are narrow.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    flatten,
    lit,
    transform,
    when,
)

from oddsmill.functions import json_text
from oddsmill.operators.rows import spread, with_column_evaluated_once
from oddsmill.tables import STRAY_BODIES

EVENTS_ENDPOINT = "/events"
MARKETS_ENDPOINT = "/markets"

# The client retries a request after these outcomes, up to `LAST_ATTEMPT` (zero-based).
RETRYABLE_OUTCOMES = ("429", "5xx", "timeout", "network")
LAST_ATTEMPT = 3


def is_http_success() -> Column:
    """Check whether an attempt has status 200 and no transport error, regardless of its body."""
    return col("http_status").eqNullSafe(200) & col("transport_error").isNull()


def decode(responses_df: DataFrame) -> DataFrame:
    """Parse each body once and replace it with the columns needed downstream.

    - `outcome`, `is_final`, `retry_count`: the attempt's result and retry status.
    - `is_delivery`: whether the response is a JSON array, stored as variants in `elements`.
    - `document_ids`, `market_ids`, `series_ids`: the top-level and nested ids in the array.
    - `stray_body`: the body of a successful response that is not a JSON array.
    """
    json_text.allow_duplicate_keys(responses_df.sparkSession)
    parsed_body, *column_groups = _decoding_columns()
    decoded_df = with_column_evaluated_once(spread(responses_df), "parsed", parsed_body)
    for columns in column_groups:
        decoded_df = decoded_df.withColumns(columns)
    return decoded_df.drop("parsed", "body")


@cache
def _decoding_columns() -> tuple[Column, dict[str, Column], dict[str, Column]]:
    body = col("body")
    status = col("http_status")
    error = col("transport_error")
    parsed_body = when(
        is_http_success(), json_text.parse_document(body, "array<variant>")
    )
    elements = col("parsed.value")
    is_valid_body = col("parsed").isNotNull() | body.isNull() | body.rlike(r"^\s*\z")
    outcome = (
        when(error.isin("timeout", "network"), error)
        .when(error.isNotNull() | status.isNull(), "unknown")
        .when(status == 200, when(is_valid_body, "ok").otherwise("unknown"))
        .when(status >= 500, "5xx")
        .otherwise(status.cast("string"))
    )
    content_columns = {
        "outcome": outcome,
        "is_delivery": elements.isNotNull(),
        "elements": elements,
        "document_ids": array_compact(
            transform(elements, lambda e: json_text.text(e, "id"))
        ),
        "market_ids": _nested_ids(elements, "markets"),
        "series_ids": _nested_ids(elements, "series"),
        "stray_body": when(
            is_http_success() & elements.isNull(), coalesce(body, lit(""))
        ),
    }

    outcome = col("outcome")
    attempt = col("attempt")
    is_final = ~outcome.isin(*RETRYABLE_OUTCOMES) | (attempt >= LAST_ATTEMPT)
    retry_count = when(outcome == "404", 0).otherwise(attempt)
    retry_columns = {
        "is_final": is_final,
        "retry_count": when(is_final & (outcome != "ok"), retry_count),
    }
    return parsed_body, content_columns, retry_columns


def _nested_ids(elements: Column, field: str) -> Column:
    events = F.filter(
        elements, lambda element: json_text.text(element, "id").isNotNull()
    )
    ids_per_event = transform(
        events, lambda event: json_text.extract_element_ids(event, f"$.{field}")
    )
    return when(
        col("endpoint") == EVENTS_ENDPOINT, array_compact(flatten(ids_per_event))
    )


def drop_bodies(decoded_df: DataFrame) -> DataFrame:
    """Drop the payload columns to make staging cheap. Failures and counters do not need them."""
    return decoded_df.drop("elements", "stray_body")


def stray_bodies(decoded_df: DataFrame) -> DataFrame:
    """Return the distinct successful responses whose body is not a JSON array, for quarantine."""
    non_array_df = decoded_df.filter(col("stray_body").isNotNull())
    quarantine_df = non_array_df.withColumnRenamed("stray_body", "body").selectExpr(
        *STRAY_BODIES.columns
    )
    return quarantine_df.distinct()
