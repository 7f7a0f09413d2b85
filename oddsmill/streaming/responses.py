"""Streaming jobs that process landed API responses without loading the main warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, window

from oddsmill.functions.dates import utc_date
from oddsmill.ingest import documents, market_merge
from oddsmill.ingest.responses import decode, is_http_success
from oddsmill.monitoring.fetch_health import FAILURE_RATE_THRESHOLD
from oddsmill.operators.grouping import sum_by_key
from oddsmill.sources.scratch import ScratchSpace
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming.bronze import open_batch
from oddsmill.streaming.feed import Feed, deduplicate_stream
from oddsmill.tables import API_RESPONSES, Table

FAILURE_WINDOW = "15 minutes"

MERGED_MARKETS = Table(
    "streaming",
    "merged_markets",
    market_merge.CHUNK_KEY,
    dict(
        run_id="string",
        chunk_no="bigint",
        market_id="string",
        event_id="string",
        quoted="boolean",
        raw_payload="string",
    ),
    partition="run_id",
)

FAILURE_WINDOWS = Table(
    "streaming",
    "failure_windows",
    ("window_start", "endpoint"),
    dict(
        window_start="timestamp",
        endpoint="string",
        attempts="bigint",
        failures="bigint",
        rate_limited="bigint",
        alert="boolean",
    ),
)

# Attempts already counted, kept for deduplication. Duplicates always have the same `day`, so a
# batch only needs to read the partitions for its own days.
COUNTED_ATTEMPTS = Table(
    "streaming",
    "counted_attempts",
    ("response_id",),
    dict(
        response_id="bigint",
        day="string",
        window_start="timestamp",
        endpoint="string",
        failures="int",
        rate_limited="int",
    ),
    partition="day",
)


def merge_passes(warehouse: Warehouse, feed: Feed) -> None:
    """Incrementally update `merged_markets` from listings and quotes that arrive in any order.

    A market is published as soon as it is listed and updated when its quote arrives. A quote that
    arrives first is buffered in the market log until its market is listed.
    """
    feed.drain_into(warehouse, feed.read(API_RESPONSES), _publish_merged_markets)


def _publish_merged_markets(warehouse: Warehouse, responses: DataFrame) -> None:
    with open_batch(warehouse, responses) as batch:
        pairs_df = market_merge.pair_listings_with_quotes(
            batch.market_sightings(market_merge.CHUNK_KEY)
        )
        batch.draft.patch(MERGED_MARKETS, market_merge.merge(pairs_df))


def watch_failures(warehouse: Warehouse, feed: Feed) -> None:
    """Update `failure_windows` with attempt and failure counts per endpoint and 15-minute window."""
    attempts = feed.read(API_RESPONSES).select(
        "response_id",
        utc_date("fetched_at").cast("string").alias("day"),
        window("fetched_at", FAILURE_WINDOW)["start"].alias("window_start"),
        "endpoint",
        (~is_http_success()).cast("int").alias("failures"),
        (col("http_status") == 429).cast("int").alias("rate_limited"),
    )
    feed.drain_into(warehouse, attempts, _publish_failure_windows)


def _publish_failure_windows(warehouse: Warehouse, attempts: DataFrame) -> None:
    """Deduplicate attempts against those already counted and add the new ones to their windows."""
    key = FAILURE_WINDOWS.key
    with warehouse.transaction() as txn, ScratchSpace(warehouse.spark) as scratch:
        attempts, metrics = scratch.stage_measured(
            attempts.distinct(), days=collect_set("day")
        )
        counted_df = txn.read(
            COUNTED_ATTEMPTS, metrics["days"], attempts.select("response_id")
        )
        new_df = txn.append(
            COUNTED_ATTEMPTS, attempts.join(counted_df, "response_id", "left_anti")
        )

        deltas_df = new_df.selectExpr(*key, "1 AS attempts", "failures", "rate_limited")
        existing_df = txn.read(FAILURE_WINDOWS, keys=new_df.select(*key)).drop("alert")
        alert = col("failures") / col("attempts") > FAILURE_RATE_THRESHOLD
        txn.patch(
            FAILURE_WINDOWS,
            sum_by_key([existing_df, deltas_df], key).withColumn("alert", alert),
        )


def first_seen_series(output: str, feed: Feed) -> DataFrame:
    """Append each series document to the `output` directory once per run and return its contents."""
    occurrences_df = documents.extract_series_occurrences(
        decode(feed.read(API_RESPONSES))
    ).select(
        "run_id",
        "series_id",
        "fetch_place.response_id",
        "fetch_place.event_id",
        "raw_payload",
    )
    deduplicated_df = deduplicate_stream(occurrences_df, ["run_id", "series_id"])
    feed.drain(deduplicated_df.writeStream.format("parquet").option("path", output))
    return feed.spark.read.schema(occurrences_df.schema).parquet(output)
