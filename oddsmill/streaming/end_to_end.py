"""End-to-end stream that loads each micro-batch of responses into bronze, silver and gold.

A late response can supersede a bronze row that silver has already consumed, and the replacement
may have a different condition ID or be unparseable. The typed form of every bronze row is
therefore stored, so a superseded row's contribution can be retracted and recomputed from its key's
remaining history. All tables are upserted by key, so a batch shuffles and writes only the affected
rows rather than the full history.
"""

from __future__ import annotations

from concurrent.futures import Future
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from oddsmill import tables
from oddsmill.gold import publish
from oddsmill.ingest.failures import compute_run_counters
from oddsmill.ingest.responses import stray_bodies
from oddsmill.monitoring import ledger
from oddsmill.operators.upsert import compute_diff
from oddsmill.session import side_by_side, run_concurrently
from oddsmill.silver import build, payloads
from oddsmill.silver.payloads import ENTITIES, Entity, TypedFrames
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming import bronze
from oddsmill.streaming.feed import Feed
from oddsmill.streaming.findings import BatchFindings, UpsertOutcomes

TYPED_TABLES = {
    entity: tables.Table(
        "streaming",
        f"typed_{entity.raw.name}",
        ("run_id", "entity_id"),
        dict(row_id="bigint", run_id="string", entity_id="string")
        | entity.silver.columns
        | dict.fromkeys(entity.id_lists, tables.LIST)
        | dict(readable="boolean", bad_columns=tables.LIST, raw_payload="string"),
        partition="run_id",
    )
    for entity in ENTITIES
}


class ChangeSet(NamedTuple):
    """A batch's incoming typed rows and the existing rows they supersede."""

    arrived: DataFrame
    withdrawn: DataFrame
    any_withdrawn: bool


def run(warehouse: Warehouse, feed: Feed, strict: bool = False) -> None:
    """Process landed responses, refreshing gold after each batch, then mark their runs complete.

    Mid-stream, a failed quality gate only skips the gold refresh. Once the input ends, it raises
    `QualityError` and the runs remain `running`. See `write_batch` for `strict`.
    """

    def write_and_refresh(warehouse: Warehouse, responses: DataFrame) -> None:
        write_batch(warehouse, responses, strict)
        publish.refresh_if_checks_pass(warehouse)

    feed.drain_into(warehouse, feed.read(tables.API_RESPONSES), write_and_refresh)
    if feed.more_to_come:
        return
    counters_df = _finalize_open_runs(warehouse)
    publish.refresh(warehouse)
    if counters_df is not None:
        ledger.complete(warehouse, counters_df)
        with warehouse.transaction() as txn:
            txn.properties[bronze.OPEN_RUNS] = []


def run_to_silver(warehouse: Warehouse, feed: Feed, strict: bool = False) -> None:
    """Load landed responses into bronze, silver and the findings tables without refreshing gold."""
    feed.drain_into(
        warehouse, feed.read(tables.API_RESPONSES), partial(write_batch, strict=strict)
    )


def write_batch(
    warehouse: Warehouse, responses: DataFrame, strict: bool = False
) -> None:
    """Commit one micro-batch atomically to bronze, silver and the findings tables.

    With `strict`, a batch with an unparseable payload or a duplicate key within a run raises
    `StrictValidationError` before silver is written, and none of its data is committed.

    Steps run concurrently and wait only for their inputs, so small ones overlap market parsing.
    """
    with bronze.open_batch(warehouse, responses) as batch, side_by_side(
        warehouse.spark
    ) as submit:
        if not set(batch.runs) <= set(batch.draft.properties.get(bronze.OPEN_RUNS, ())):
            ledger.mark_running(warehouse, batch.decoded, batch.now)
        change_futures = {
            entity: submit(_write_typed, batch, entity) for entity in ENTITIES
        }
        submit(bronze.write_failures, batch.draft, batch.decoded)
        submit(batch.draft.patch, tables.STRAY_BODIES, stray_bodies(batch.decoded))

        def submit_upserts() -> UpsertOutcomes:
            return {
                t: submit(_write_silver, batch, t, change_futures[t.entity])
                for t in build.TARGETS
            }

        outcomes = {} if strict else submit_upserts()
        incoming_dfs = {
            entity: future.result().arrived for entity, future in change_futures.items()
        }
        superseded_dfs = {
            entity: future.result().withdrawn
            for entity, future in change_futures.items()
        }
        submit(_write_quarantine, batch, incoming_dfs, superseded_dfs)
        findings = BatchFindings(batch, incoming_dfs, superseded_dfs)
        if strict:
            findings.refuse_bad_runs()
            outcomes = submit_upserts()
        findings.write(outcomes)


def _write_typed(batch: bronze.MicroBatch, entity: Entity) -> ChangeSet:
    changed_df = batch.write_documents(entity.raw)
    keys_df = changed_df.selectExpr("run_id", f"{entity.id_column} AS entity_id")
    existing_df = batch.draft.read(TYPED_TABLES[entity], batch.runs, keys_df)
    incoming_df, (superseded_df, superseded_count) = run_concurrently(
        batch.draft.spark,
        partial(
            batch.draft.patch, TYPED_TABLES[entity], payloads.typed(entity, changed_df)
        ),
        partial(batch.scratch.stage_counted, existing_df),
    )
    return ChangeSet(
        incoming_df,
        superseded_df if superseded_count else superseded_df.limit(0),
        superseded_count > 0,
    )


def _write_quarantine(
    batch: bronze.MicroBatch, arrived: TypedFrames, withdrawn: TypedFrames
) -> None:
    diff_df = compute_diff(
        *map(build.quarantined, (withdrawn, arrived)), tables.QUARANTINE.key
    )
    batch.draft.patch(tables.QUARANTINE, diff_df)


def _write_silver(
    batch: bronze.MicroBatch, target: build.UpsertTarget, pending: Future[ChangeSet]
) -> DataFrame:
    txn = batch.draft
    scratch = batch.scratch
    typed_table = TYPED_TABLES[target.entity]
    change_set = pending.result()

    def read_history(keys: DataFrame) -> DataFrame:
        entity_keys_df = keys.select(*target.entity.silver.key)
        source_keys_df = scratch.stage(
            txn.candidates(typed_table, entity_keys_df).select(*typed_table.key)
        )
        return target.history(txn.read(typed_table, keys=source_keys_df))

    retraction = None
    if change_set.any_withdrawn:
        retraction = build.Retraction(
            target.history(change_set.withdrawn), read_history
        )
    history_df = target.history(change_set.arrived)
    return build.upsert(
        txn, scratch, target, history_df, batch.now, retraction=retraction
    )


def _finalize_open_runs(warehouse: Warehouse) -> DataFrame | None:
    """Dead-letter the open runs' missing events and return their counters; None if none is open."""
    with warehouse.transaction() as txn:
        if not txn.properties.get(bronze.OPEN_RUNS):
            return None
        counters_df, _ = run_concurrently(
            warehouse.spark,
            partial(
                txn.patch,
                tables.LOAD_REPORT,
                compute_run_counters(bronze.get_open_run_requests(txn)),
            ),
            partial(bronze.check_coverage, txn),
        )
    return counters_df
