"""Ingestion queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, transform

from oddsmill.functions import casts, json_text
from oddsmill.ingest import documents, failures, id_list, market_merge, responses
from oddsmill.sources.folders import (
    read_landed_responses,
    open_warehouse,
    make_table_reader,
)
from oddsmill.sources.scratch import stage
from oddsmill.tables import ID_LIST_LINES, MONEY, STRAY_BODIES


def _read_decoded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.decode(read_landed_responses(spark, data_dir))


def _read_first_pass_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_decoded_responses(spark, data_dir).filter(
        col("endpoint") == responses.EVENTS_ENDPOINT
    )


def event_id_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event ids to fetch by line, stripping headers, BOMs, quotes and whitespace."""
    return id_list.parse_id_lines(make_table_reader(spark, data_dir)(ID_LIST_LINES))


def request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the id list into requests of up to 50 ids, in list order."""
    return id_list.requests(event_id_list_scan(spark, data_dir))


def response_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each HTTP attempt and whether it is the request's final attempt."""
    columns = "response_id run_id endpoint attempt outcome is_final retry_count".split()
    return _read_decoded_responses(spark, data_dir).select(columns).distinct()


def failed_request_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one error row per id in each permanently failed request."""
    columns = "response_id position run_id entity_type entity_id endpoint error_type retry_count"
    return failures.explode_failed_ids(_read_decoded_responses(spark, data_dir)).select(
        columns.split()
    )


def events_not_returned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids that a run requested but that none of its responses returned."""
    return failures.find_missing_events(_read_decoded_responses(spark, data_dir)).drop(
        "attempted_at"
    )


def event_documents_scan(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize each first-pass event, quarantining non-array response bodies in `stray_bodies`."""
    summaries = array_compact(transform("elements", documents.event_outline))
    decoded_df = _read_first_pass_responses(spark, data_dir).withColumn(
        "outlines", summaries
    )
    staged_df = stage(
        decoded_df.drop("elements", "document_ids", "market_ids", "series_ids")
    )
    with open_warehouse(spark, warehouse_dir).transaction() as txn:
        txn.patch(STRAY_BODIES, responses.stray_bodies(staged_df))

    events_df = staged_df.selectExpr(
        "response_id", "run_id", "chunk_no", "inline(outlines)"
    )
    leading_cols = ("response_id", "position", "run_id", "chunk_no")
    return events_df.select(
        *leading_cols, *events_df.drop(*leading_cols).columns
    ).distinct()


def quote_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each chunk's second-pass requests from the landed events, up to 50 markets each."""
    return market_merge.build_quote_requests(
        market_merge.extract_market_occurrences(
            _read_first_pass_responses(spark, data_dir)
        )
    )


def market_quotes_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each second-pass quote with typed metrics, null where missing or invalid."""
    metric_names = ("volume24hr", "volume_num", "liquidity_num")
    metrics = [
        casts.number(json_text.text(col("document"), field), MONEY).alias(name)
        for name, field in zip(metric_names, market_merge.METRIC_FIELDS)
    ]
    quotes_df = documents.delivered(
        _read_decoded_responses(spark, data_dir), responses.MARKETS_ENDPOINT
    ).select(
        "response_id",
        "position",
        "run_id",
        "chunk_no",
        col("document_id").alias("market_id"),
        documents.was_requested(col("document_id")).alias("was_requested"),
        *metrics,
    )
    return quotes_df.distinct()


def two_pass_market_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nested market's metrics after merging in its quote, per run and chunk."""
    pairs_df = market_merge.pair_listings_with_quotes(
        market_merge.extract_market_occurrences(
            _read_decoded_responses(spark, data_dir)
        )
    )
    return market_merge.figures(market_merge.merge(pairs_df))
