"""Inspect raw bronze payloads, whether or not they conform to the silver schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, create_map, explode, lit, when

from oddsmill.functions import json_text
from oddsmill.ingest.documents import explode_documents
from oddsmill.operators.rows import spread, union_all, with_column_evaluated_once
from oddsmill.sources.folders import TableReader
from oddsmill.tables import RAW_TABLES


def extract_nested_children(raw_events: DataFrame) -> DataFrame:
    """Return one row per market or series nested in an event, with its parent and position."""
    json_text.allow_duplicate_keys(raw_events.sparkSession)
    event, child = col("event"), col("child")
    payload = json_text.parse_document(col("raw_payload"), "variant")["value"]
    children_by_type = create_map(
        lit("market"),
        json_text.elements(event, "markets"),
        lit("series"),
        json_text.elements(event, "series"),
    )
    parents = with_column_evaluated_once(spread(raw_events), "event", payload).select(
        "run_id", "event_id", explode(children_by_type).alias("child_type", "children")
    )
    is_series = col("child_type") == "series"
    label = when(is_series, json_text.text(child, "title"))
    return explode_documents(
        parents, col("children"), "child", "position", "child_id"
    ).select(
        "run_id",
        "event_id",
        "child_type",
        "position",
        "child_id",
        label.otherwise(json_text.text(child, "question")).alias("label"),
        (is_series & (col("position") == 1)).alias("is_primary"),
    )


def profile_payload_fields(read_table: TableReader) -> DataFrame:
    """Count documents per top-level payload field and JSON type, with the first and last run."""
    payloads = union_all(
        read_table(raw_table).selectExpr(
            f"'{raw_table.name}' AS table_name", "run_id", "raw_payload"
        )
        for raw_table in RAW_TABLES
    )
    json_text.allow_duplicate_keys(payloads.sparkSession)
    parsed = json_text.parse_document(
        col("raw_payload"), "map<string,variant>", keep_digits=False
    )
    fields = spread(payloads).select(
        "table_name", "run_id", explode(parsed["value"]).alias("field_name", "value")
    )
    is_blank = (col("json_type") == "string") & (col("value").cast("string") == "")
    group_key = ("table_name", "field_name", "json_type")
    # Pre-aggregate per run so the large aggregation avoids string min/max, which requires a sort.
    counts_per_run = (
        fields.withColumn("json_type", json_text.json_type_name(col("value")))
        .groupBy(*group_key, "run_id")
        .agg(count("*").alias("seen"), count_if(is_blank).alias("blank"))
    )
    return counts_per_run.groupBy(*group_key).agg(
        F.sum("seen").alias("documents"),
        F.sum("blank").alias("blank_documents"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
    )
