"""Atomic mart publishing. Readers see the old marts until the new ones are written and validated."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from oddsmill.functions.dates import utc_now
from oddsmill.gold import marts, views
from oddsmill.gold.changes import ChangeSet
from oddsmill.operators.rows import estimated_bytes
from oddsmill.operators.upsert import compute_diff
from oddsmill.quality import gate
from oddsmill.session import run_concurrently
from oddsmill.sources.folders import TableReader
from oddsmill.sources.scratch import ScratchSpace, stage
from oddsmill.sources.warehouse import Transaction, Version, Warehouse
from oddsmill.tables import (
    EVENT_SUMMARY,
    MARTS,
    REFRESH_LOG,
    SILVER_MARKETS,
    SILVER_TABLES,
    Table,
)

log = logging.getLogger(__name__)

# Once patches exceed this fraction of silver's bytes, a full rebuild is cheaper than patching a mart.
REBUILD_SHARE = 0.2


class RefreshStats(NamedTuple):
    """A mart's row count after a refresh, and the number of rows the refresh wrote."""

    row_count: int
    rows_written: int


def refresh(
    warehouse: Warehouse,
    target_marts: Sequence[Table] = MARTS,
    gated: bool = True,
    afresh: bool = False,
) -> None:
    """Refresh marts from one silver version, publish them atomically and record their row counts.

    The refresh is incremental where possible; `afresh` forces a full rebuild.
    Raises `QualityError` if a mart has duplicate keys, or if `gated` and a quality check fails.
    """
    with warehouse.transaction() as txn, ScratchSpace(warehouse.spark) as scratch:
        stale_marts = [
            mart
            for mart in target_marts
            if afresh or not _is_up_to_date(txn, mart, gated)
        ]
        if stale_marts:
            changes = (
                None
                if afresh
                else _get_incremental_changes(
                    warehouse, txn, stale_marts, gated, scratch
                )
            )
            read_silver = txn.read if changes else _stage_event_inputs(txn, scratch)
            if gated:
                gate.enforce_checks(read_silver, changes and changes.read)

            def refresh_mart(mart: Table) -> RefreshStats:
                if changes:
                    return _patch(txn, mart, scratch.stage(changes.of(mart)))
                return _rebuild_mart(txn, mart, read_silver)

            stats = run_concurrently(
                warehouse.spark, *(partial(refresh_mart, mart) for mart in stale_marts)
            )
            _record_refresh(txn, dict(zip(stale_marts, stats)), gated)
    views.register_views(warehouse)


def refresh_if_checks_pass(warehouse: Warehouse) -> None:
    """Refresh both marts. If a quality check fails, log a warning and leave them unchanged."""
    try:
        refresh(warehouse)
    except gate.QualityError as error:
        log.warning("gold is held back: %s", error)


def merge_event_changes(warehouse: Warehouse, gated: bool = True) -> DataFrame:
    """Merge only the changed rows into `event_summary` and return them with their `change` type."""
    mart = EVENT_SUMMARY
    with warehouse.transaction() as txn, ScratchSpace(warehouse.spark) as scratch:
        changes = _get_incremental_changes(warehouse, txn, [mart], gated, scratch)
        if gated:
            gate.enforce_checks(txn.read, changes and changes.read)
        if changes:
            changed_rows = stage(changes.of(mart))
        else:
            changed_rows = stage(
                compute_diff(txn.read(mart), marts.event_summary(txn.read), mart.key)
            )
        _record_refresh(txn, {mart: _patch(txn, mart, changed_rows)}, gated)
    views.register_views(warehouse)
    return changed_rows.select(*mart.columns, "change")


def _get_incremental_changes(
    warehouse: Warehouse,
    txn: Transaction,
    target_marts: Sequence[Table],
    gated: bool,
    scratch: ScratchSpace,
) -> ChangeSet | None:
    """Return the silver changes since the marts were built, or None if unavailable or too large."""
    lineages = [_get_lineage(txn, mart, gated) for mart in target_marts]
    if not all(lineages) or len({lineage["version"] for lineage in lineages}) > 1:
        return None
    before = warehouse.earlier(lineages[0]["version"], SILVER_TABLES)
    patches = {
        table: before and txn.patched_since(table, before) for table in SILVER_TABLES
    }
    if any(patch is None for patch in patches.values()):
        return None
    silver_bytes = sum(
        estimated_bytes(txn.candidates(table)) for table in SILVER_TABLES
    )
    if sum(map(estimated_bytes, patches.values())) > REBUILD_SHARE * silver_bytes:
        return None
    return ChangeSet(before, txn, patches, scratch)


def _stage_event_inputs(version: Version, scratch: ScratchSpace) -> TableReader:
    """Return a reader for the silver columns shared by the quality gate and both marts.

    Patched tables are staged so that their patches are applied only once.
    """

    def prepare_input(table: Table) -> DataFrame:
        df = version.read(table).select(*table.key, *marts.EVENT_INPUT_COLUMNS[table])
        return scratch.stage(df) if version.is_patched(table) else df

    dfs = run_concurrently(
        version.spark, *(partial(prepare_input, table) for table in SILVER_TABLES)
    )
    return dict(zip(SILVER_TABLES, dfs)).__getitem__


def _rebuild_mart(
    txn: Transaction, mart: Table, read_shared: TableReader
) -> RefreshStats:
    def read_silver(table: Table) -> DataFrame:
        has_required_columns = mart is EVENT_SUMMARY or table is not SILVER_MARKETS
        return read_shared(table) if has_required_columns else txn.read(table)

    row_count = gate.require_unique_keys(
        mart, txn.replace(mart, marts.MART_BUILDERS[mart](read_silver))
    )
    return RefreshStats(row_count, row_count)


def _patch(txn: Transaction, mart: Table, rows: DataFrame) -> RefreshStats:
    counts = dict(rows.groupBy("change").count().collect())
    if counts:
        gate.require_unique_keys(mart, txn.patch(mart, rows))
    previous_count = txn.properties.get(mart.name, {}).get("row_count", 0)
    return RefreshStats(
        previous_count + counts.get("insert", 0) - counts.get("delete", 0),
        sum(counts.values()),
    )


def _record_refresh(
    txn: Transaction, sizes: Mapping[Table, RefreshStats], gated: bool
) -> None:
    """Record each mart's lineage in a property keyed by its name, and its stats in `refresh_log`."""
    version = txn.number - 1
    lineage = dict(version=version, silver=_silver_write_versions(txn), gated=gated)
    for mart, stats in sizes.items():
        txn.properties[mart.name] = dict(lineage, row_count=stats.row_count)
        log.info("gold: %s has %d rows, %d of them just written", mart.name, *stats)
    values = ", ".join(
        str((version, mart.name, *stats)) for mart, stats in sizes.items()
    )
    log_rows = txn.spark.sql(
        f"VALUES {values} AS t(silver_version, mart, {', '.join(RefreshStats._fields)})"
    )
    txn.patch(
        REFRESH_LOG, log_rows.withColumn("refreshed_at", lit(utc_now())).coalesce(1)
    )


def _get_lineage(version: Version, mart: Table, gated: bool) -> dict | None:
    """Return a mart's lineage, or None if it has none or if `gated` and its build skipped the gate."""
    lineage = version.properties.get(mart.name)
    return lineage if lineage and (lineage["gated"] or not gated) else None


def _is_up_to_date(version: Version, mart: Table, gated: bool) -> bool:
    lineage = _get_lineage(version, mart, gated)
    return bool(lineage) and lineage["silver"] == _silver_write_versions(version)


def _silver_write_versions(version: Version) -> list[list[str]]:
    return [list(version.last_writes([table]).values()) for table in SILVER_TABLES]
