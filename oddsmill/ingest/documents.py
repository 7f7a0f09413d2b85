"""Extract documents (array elements that are objects with a non-null id) from API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    col,
    concat,
    is_variant_null,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from oddsmill.functions import json_text
from oddsmill.ingest.responses import EVENTS_ENDPOINT


def explode_documents(
    parent_df: DataFrame,
    elements: Column,
    document_col: str,
    position_col: str,
    id_col: str,
) -> DataFrame:
    """Explode `elements` into one row per document, with its id and position.

    Positions are 1-based and count all elements, including those that are not documents.
    """
    exploded_df = parent_df.select(
        "*", posexplode(elements).alias(position_col, document_col)
    )
    exploded_df = exploded_df.withColumns(
        {
            position_col: col(position_col) + 1,
            id_col: json_text.text(col(document_col), "id"),
        }
    )
    return exploded_df.filter(col(id_col).isNotNull())


def delivered(decoded_df: DataFrame, *endpoints: str) -> DataFrame:
    """Return each `document` from the given endpoints, with its `document_id` and `position`."""
    responses_df = decoded_df.filter(col("endpoint").isin(*endpoints)).selectExpr(
        "run_id", "endpoint", "chunk_no", "response_id", "requested_ids", "elements"
    )
    documents_df = explode_documents(
        responses_df, col("elements"), "document", "position", "document_id"
    )
    return documents_df.drop("elements")


def was_requested(document_id: Column) -> Column:
    """Check whether a returned document's id is among the request's `requested_ids`."""
    return array_contains("requested_ids", document_id).eqNullSafe(True)


def event_outline(event: Column, index: Column) -> Column:
    """Summarize the element at `index` of a first-pass body. Null if it is not a document."""
    event_id = json_text.text(event, "id")

    def count_children(field: str) -> Column:
        return size(array_compact(json_text.extract_element_ids(event, f"$.{field}")))

    def is_json_null(field: str) -> Column:
        return is_variant_null(json_text.get_variant_field(event, field))

    summary = struct(
        (index + 1).alias("position"),
        event_id.alias("event_id"),
        json_text.text(event, "title").alias("title"),
        was_requested(event_id).alias("was_requested"),
        count_children("markets").alias("market_count"),
        count_children("series").alias("series_count"),
        (is_json_null("markets") | is_json_null("series")).alias("has_null_array"),
    )
    return when(event_id.isNotNull(), summary)


def fetch_place() -> Column:
    """Build a struct of a document's fetch-order sort key and its own or parent event id."""
    event_id = col("document_id").alias("event_id")
    return struct("chunk_no", "response_id", "position", "child_position", event_id)


def request_params(document: Column) -> Column:
    """Build `{"id": ...}`, preserving the id's original JSON type (number or string)."""
    id_json = json_text.to_json_text(json_text.get_variant_field(document, "id"))
    return concat(lit('{"id": '), id_json, lit("}"))


def extract_event_occurrences(decoded_df: DataFrame) -> DataFrame:
    """Return every first-pass event, including duplicates, with its full JSON as `raw_payload`."""
    events_df = delivered(decoded_df, EVENTS_ENDPOINT).withColumn(
        "child_position", lit(0)
    )
    return events_df.select(
        "run_id",
        col("document_id").alias("event_id"),
        fetch_place().alias("fetch_place"),
        json_text.to_json_text(col("document")).alias("raw_payload"),
        request_params(col("document")).alias("request_params"),
    )


def extract_series_occurrences(decoded_df: DataFrame) -> DataFrame:
    """Return every series nested in a first-pass event, including duplicates."""
    nested_series = json_text.elements(col("document"), "series")
    events_df = delivered(decoded_df, EVENTS_ENDPOINT)
    return explode_documents(
        events_df, nested_series, "series", "child_position", "series_id"
    ).select(
        "run_id",
        "series_id",
        fetch_place().alias("fetch_place"),
        json_text.to_json_text(col("series")).alias("raw_payload"),
    )
