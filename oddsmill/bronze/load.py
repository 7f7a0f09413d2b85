"""Ingest landed API responses into the bronze tables.

Bronze is partitioned by run, and a load reads and writes only the runs present in its responses.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, xxhash64

from oddsmill import tables
from oddsmill.functions.dates import utc_now
from oddsmill.ingest import documents, failures, market_merge
from oddsmill.ingest.responses import (
    EVENTS_ENDPOINT,
    MARKETS_ENDPOINT,
    decode,
    stray_bodies,
    drop_bodies,
)
from oddsmill.operators.grouping import keep_first
from oddsmill.operators.upsert import upsert
from oddsmill.session import run_concurrently
from oddsmill.sources.scratch import ScratchSpace
from oddsmill.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Columns updated by a later document for the same market and run. The first parent event is kept.
_MARKET_UPDATE_COLUMNS = ("raw_payload", "fetch_place", "quoted")


def load(
    warehouse: Warehouse,
    responses: DataFrame,
    now: datetime | None = None,
    on_decoded: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Write the responses' documents and dead letters to bronze, and return per-run counters.

    A run can be reloaded after a crash or with additional responses: its existing events and
    series are left unchanged, and its markets are updated with the new payload. `on_decoded` is
    called with the staged decoded responses, so that a report does not have to parse them again.
    """
    spark, now = warehouse.spark, now or utc_now()
    with warehouse.transaction() as draft, ScratchSpace(spark) as scratch:
        decoded, runs = stage_decoded(scratch, responses)
        counters, *_ = run_concurrently(
            spark,
            lambda: draft.patch(
                tables.LOAD_REPORT, failures.compute_run_counters(decoded)
            ),
            lambda: draft.patch(tables.STRAY_BODIES, stray_bodies(decoded)),
            *(
                partial(writer, draft, decoded, runs, now)
                for writer in _WRITERS.values()
            ),
            lambda: on_decoded and on_decoded(decoded),
        )
    log.info("bronze: loaded runs %s", ", ".join(runs))
    return counters


def load_table(
    warehouse: Warehouse,
    table: tables.Table,
    responses: DataFrame,
    now: datetime | None = None,
) -> list[str]:
    """Load a single bronze table with the same semantics as `load`, and return the run ids."""
    runs = sorted(responses.agg(collect_set("run_id")).first()[0])
    with warehouse.transaction() as draft, ScratchSpace(warehouse.spark) as scratch:
        decoded = decode(responses)
        if table is tables.FETCH_ERRORS:
            decoded = scratch.stage(drop_bodies(decoded))
        _WRITERS[table](draft, decoded, runs, now or utc_now())
    return runs


def stage_decoded(
    scratch: ScratchSpace, responses: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Decode and stage the responses once for all target tables; return them with their run ids."""
    decoded, metrics = scratch.stage_measured(
        decode(responses), runs=collect_set("run_id")
    )
    return decoded, sorted(metrics["runs"])


def event_rows(decoded: DataFrame, now: datetime) -> DataFrame:
    """Build `raw_events` rows, keeping the first document per run and event in fetch order."""
    deduplicated = keep_first(
        documents.extract_event_occurrences(decoded),
        tables.RAW_EVENTS.key,
        ["fetch_place"],
    )
    return _add_ingestion_metadata(
        deduplicated, tables.RAW_EVENTS, EVENTS_ENDPOINT, now
    )


def series_rows(decoded: DataFrame, now: datetime) -> DataFrame:
    """Build `raw_series` rows, keeping the first document per run and series in fetch order."""
    deduplicated = keep_first(
        documents.extract_series_occurrences(decoded),
        tables.RAW_SERIES.key,
        ["fetch_place"],
    )
    return _add_ingestion_metadata(
        deduplicated, tables.RAW_SERIES, EVENTS_ENDPOINT, now
    )


def market_rows(occurrences: DataFrame, now: datetime) -> DataFrame:
    """Build `raw_markets` rows from the last chunk's merged payload and the first chunk's event."""
    merged = market_merge.merge_per_run(occurrences)
    return _add_ingestion_metadata(merged, tables.RAW_MARKETS, MARKETS_ENDPOINT, now)


def build_dead_letter_rows(dead_letters: DataFrame) -> DataFrame:
    """Build `fetch_errors` rows by adding a surrogate `row_id` to each dead letter."""
    return dead_letters.withColumn("row_id", _surrogate_row_id(tables.FETCH_ERRORS))


def _surrogate_row_id(table: tables.Table) -> Column:
    """Hash the key into an id that is stable across retries and negative to avoid serial ids."""
    return xxhash64(*table.key).bitwiseOR(-(1 << 63))


def _add_ingestion_metadata(
    df: DataFrame, table: tables.Table, endpoint: str, now: datetime
) -> DataFrame:
    metadata = dict(
        row_id=_surrogate_row_id(table),
        source_endpoint=lit(endpoint),
        ingested_at=lit(now),
    )
    return df.withColumns(metadata).selectExpr(*table.types)


def _append_new_rows(
    draft: Transaction, table: tables.Table, df: DataFrame, runs: list[str]
) -> None:
    draft.append(table, df.join(draft.read(table, runs), list(table.key), "left_anti"))


def _write_events(
    draft: Transaction, decoded: DataFrame, runs: list[str], now: datetime
) -> None:
    _append_new_rows(draft, tables.RAW_EVENTS, event_rows(decoded, now), runs)


def _write_series(
    draft: Transaction, decoded: DataFrame, runs: list[str], now: datetime
) -> None:
    _append_new_rows(draft, tables.RAW_SERIES, series_rows(decoded, now), runs)


def _write_markets(
    draft: Transaction, decoded: DataFrame, runs: list[str], now: datetime
) -> None:
    table = tables.RAW_MARKETS
    update_columns = (*_MARKET_UPDATE_COLUMNS, "ingested_at")
    updates = market_rows(market_merge.extract_market_occurrences(decoded), now)
    draft.replace(
        table, upsert(draft.read(table, runs), updates, table.key, update_columns)
    )


def _write_dead_letters(draft: Transaction, decoded: DataFrame, *_: object) -> None:
    """Upsert dead letters, rewriting only the run partitions that have new errors."""
    table = tables.FETCH_ERRORS
    update_columns = (*failures.ERROR_DETAIL_COLUMNS, "root_cause")
    with ScratchSpace(draft.spark) as scratch:
        dead_letters = build_dead_letter_rows(failures.build_dead_letters(decoded))
        dead_letters, metrics = scratch.stage_measured(
            dead_letters, runs=collect_set("run_id")
        )
        if metrics["runs"]:
            existing = draft.read(table, metrics["runs"])
            draft.replace(
                table, upsert(existing, dead_letters, table.key, update_columns)
            )


_WRITERS = {
    tables.RAW_EVENTS: _write_events,
    tables.RAW_SERIES: _write_series,
    tables.RAW_MARKETS: _write_markets,
    tables.FETCH_ERRORS: _write_dead_letters,
}
