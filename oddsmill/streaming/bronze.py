"""Streaming ingestion of API responses into the bronze and dead-letter tables.

State is kept in the tables themselves. Each micro-batch is compared only with existing rows for
its own runs and keys, so completed runs add no cost and no payloads are held in a state store.
Load each run with either a stream or the batch job, not both.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from oddsmill import tables
from oddsmill.bronze import load
from oddsmill.functions.dates import utc_now
from oddsmill.ingest import failures, market_merge
from oddsmill.ingest.responses import EVENTS_ENDPOINT, decode
from oddsmill.operators.rows import union_all
from oddsmill.session import run_concurrently
from oddsmill.sources.scratch import ScratchSpace
from oddsmill.sources.warehouse import Transaction, Version, Warehouse
from oddsmill.streaming.feed import Feed
from oddsmill.tables import API_RESPONSES, FETCH_ERRORS, LIST, RAW_MARKETS, Table

# Warehouse property listing the runs that have received responses since the input last ended.
OPEN_RUNS = "open_runs"

# Keeps every listing and quote, since a late arrival can change a merged market. The file layout
# follows the responses, so each market's rows are clustered in a few files.
MARKET_LOG = Table(
    "streaming",
    "market_log",
    (),
    dict(
        run_id="string",
        chunk_no="bigint",
        market_id="string",
        endpoint="string",
        listing=market_merge.LISTING_SCHEMA,
        quote=market_merge.QUOTE_SCHEMA,
    ),
    partition="run_id",
)

# Metadata of every response, without payloads, for the coverage check and the run counters.
REQUEST_LOG = Table(
    "streaming",
    "request_log",
    (),
    {
        name: sql_type
        for name, sql_type in API_RESPONSES.columns.items()
        if name != "body"
    }
    | dict(
        outcome="string", is_final="boolean", retry_count="int", is_delivery="boolean"
    )
    | dict(document_ids=LIST, market_ids=LIST, series_ids=LIST),
    partition="run_id",
)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of decoded responses and the transaction shared by all of its writes."""

    before: Version
    draft: Transaction
    scratch: ScratchSpace
    decoded: DataFrame
    runs: list[str]
    now: datetime

    def write_documents(self, table: Table) -> DataFrame:
        """Upsert the batch into a raw table and return the inserted or updated rows."""
        if table is RAW_MARKETS:
            occurrences_df = self.market_sightings(table.key)
            return self.draft.patch(table, load.market_rows(occurrences_df, self.now))
        build_rows = load.event_rows
        ids_column = "document_ids"
        if table is tables.RAW_SERIES:
            build_rows = load.series_rows
            ids_column = "series_ids"
        event_responses_df = self.decoded.filter(col("endpoint") == EVENTS_ENDPOINT)
        keys_df = event_responses_df.select("run_id", explode(ids_column)).toDF(
            *table.key
        )
        existing_df = self.draft.read(table, self.runs, keys_df).alias("old")
        key_condition = " AND ".join(f"old.{name} = new.{name}" for name in table.key)
        existing_takes_precedence = expr(
            f"{key_condition} AND (old.fetch_place >= new.fetch_place) IS NOT TRUE"
        )
        incoming_df = build_rows(self.decoded, self.now).alias("new")
        return self.draft.patch(
            table, incoming_df.join(existing_df, existing_takes_precedence, "left_anti")
        )

    def market_sightings(self, key_columns: Sequence[str]) -> DataFrame:
        """Log the batch's listings and quotes, and return them with earlier ones for their keys."""
        incoming_df = self.draft.append(
            MARKET_LOG, market_merge.extract_market_occurrences(self.decoded)
        )
        return incoming_df.union(
            self.before.candidates(
                MARKET_LOG, incoming_df.select(*key_columns), self.runs
            )
        )


@contextmanager
def open_batch(warehouse: Warehouse, responses: DataFrame) -> Iterator[MicroBatch]:
    """Decode a micro-batch once and commit all writes in the `with` block atomically."""
    with warehouse.transaction() as txn, ScratchSpace(warehouse.spark) as scratch:
        decoded_df, run_ids = load.stage_decoded(scratch, responses)
        yield MicroBatch(
            warehouse.current(), txn, scratch, decoded_df, run_ids, utc_now()
        )


def ingest(warehouse: Warehouse, feed: Feed) -> None:
    """Write events, series and merged markets to bronze as their responses arrive."""
    feed.drain_into(warehouse, feed.read(API_RESPONSES), _publish_documents)


def _publish_documents(warehouse: Warehouse, responses: DataFrame) -> None:
    with open_batch(warehouse, responses) as batch:
        run_concurrently(
            warehouse.spark,
            *(partial(batch.write_documents, t) for t in tables.RAW_TABLES),
        )


def record_failures(warehouse: Warehouse, feed: Feed) -> None:
    """Dead-letter failed requests in each batch, and missing events once the input ends."""
    feed.drain_into(warehouse, feed.read(API_RESPONSES), _publish_failures)
    if not feed.more_to_come:
        with warehouse.transaction() as txn:
            check_coverage(txn)
            txn.properties[OPEN_RUNS] = []


def _publish_failures(warehouse: Warehouse, responses: DataFrame) -> None:
    with warehouse.transaction() as txn:
        write_failures(txn, decode(responses))


def write_failures(draft: Transaction, decoded: DataFrame) -> None:
    """Log a batch's requests and merge its failures into the dead-letter table by entity."""
    previous_writes = draft.last_writes([REQUEST_LOG])
    requests_df = draft.append(REQUEST_LOG, decoded)
    run_ids = [
        run_id
        for run_id, _ in draft.last_writes([REQUEST_LOG]).items()
        - previous_writes.items()
    ]
    draft.properties[OPEN_RUNS] = sorted(
        {*draft.properties.get(OPEN_RUNS, ()), *run_ids}
    )

    incoming_df = failures.build_dead_letters(requests_df, check_coverage=False)
    existing_df = draft.read(
        FETCH_ERRORS, run_ids, incoming_df.select(*FETCH_ERRORS.key)
    )
    draft.patch(
        FETCH_ERRORS,
        load.build_dead_letter_rows(
            failures.merge_dead_letters(union_all([existing_df, incoming_df]))
        ),
    )


def get_open_run_requests(version: Version) -> DataFrame:
    """Return the request log rows for the open runs."""
    return version.read(REQUEST_LOG, version.properties.get(OPEN_RUNS, []))


def check_coverage(draft: Transaction) -> None:
    """Dead-letter the open runs' missing events. A late response can still retract them."""
    if draft.properties.get(OPEN_RUNS):
        dead_letters_df = load.build_dead_letter_rows(
            failures.build_dead_letters(get_open_run_requests(draft))
        )
        draft.replace(FETCH_ERRORS, dead_letters_df, draft.properties[OPEN_RUNS])
