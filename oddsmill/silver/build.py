"""Transform phase: parse bronze runs into typed rows and upsert them into the silver tables.

Any number of runs can be applied in one pass, with a single shuffle of the typed rows and the same
result as applying them sequentially. Only stored rows that match the incoming keys are shuffled,
and only changed rows are written.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count_if, explode, lit

from oddsmill import tables
from oddsmill.functions.dates import utc_now
from oddsmill.operators.grouping import sum_by_key
from oddsmill.operators.joins import semi_join
from oddsmill.operators.rows import union_all
from oddsmill.operators.upsert import upsert_in_order
from oddsmill.quality import run_checks
from oddsmill.session import run_concurrently
from oddsmill.silver import payloads
from oddsmill.silver.payloads import ENTITIES, Entity, TypedFrames
from oddsmill.sources.scratch import ScratchSpace
from oddsmill.sources.warehouse import Transaction, Version, Warehouse

log = logging.getLogger(__name__)

# Warehouse property that maps each applied run to its latest bronze write when it was applied.
APPLIED_RUNS = "applied_runs"


@dataclass(frozen=True, eq=False)
class UpsertTarget:
    """A silver table, its source entity, and the columns that later runs may update."""

    label: str
    table: tables.Table
    entity: Entity
    refreshed: tuple[str, ...]

    @property
    def frozen(self) -> list[str]:
        """The insert-only columns, which keep their initial value."""
        return [
            c for c in self.table.columns if c not in (*self.table.key, *self.refreshed)
        ]

    def history(self, typed_df: DataFrame) -> DataFrame:
        """Extract this table's row versions from typed rows, each with its bronze `source`."""
        is_link_table = self.table is tables.SILVER_EVENT_SERIES
        versions_df = (
            payloads.links(typed_df) if is_link_table else typed_df.filter("readable")
        )
        return versions_df.selectExpr(
            *self.table.columns, "struct(run_id, entity_id, row_id) AS source"
        )


# Columns updated from the source on each run. All others keep their initial value.
_STATUS_COLUMNS = ("active", "closed", "updated_at")
_TRADING_COLUMNS = ("volume", "volume24hr", "liquidity")
_PRICE_COLUMNS = ("last_trade_price", "best_bid", "best_ask")

SERIES = UpsertTarget(
    "series",
    tables.SILVER_SERIES,
    payloads.SERIES,
    ("title", *_STATUS_COLUMNS, *_TRADING_COLUMNS),
)
EVENTS = UpsertTarget(
    "events",
    tables.SILVER_EVENTS,
    payloads.EVENTS,
    ("title", *_STATUS_COLUMNS, "volume"),
)
LINKS = UpsertTarget(
    "event_series", tables.SILVER_EVENT_SERIES, payloads.EVENTS, ("is_primary",)
)
MARKETS = UpsertTarget(
    "markets",
    tables.SILVER_MARKETS,
    payloads.MARKETS,
    (*_STATUS_COLUMNS, "accepting_orders", *_TRADING_COLUMNS, *_PRICE_COLUMNS),
)
TARGETS = (SERIES, EVENTS, LINKS, MARKETS)


class Retraction(NamedTuple):
    """The key and `source` of applied row versions that were replaced, plus a history lookup.

    `history_of` takes keys and returns at least all remaining versions of those keys.
    """

    replaced: DataFrame
    history_of: Callable[[DataFrame], DataFrame]


def build(
    warehouse: Warehouse,
    runs: Collection[str] | None = None,
    *,
    until: str | None = None,
    strict: bool = False,
    from_scratch: bool = False,
    renew: bool = True,
    now: datetime | None = None,
    also: Callable[[Transaction, TypedFrames], object] | None = None,
) -> list[str]:
    """Apply bronze runs to silver and return their ids.

    By default, applies the runs up to `until` that are new or changed since they were last applied.
    The four silver tables are committed in one transaction with the runs' rows in `quarantine`,
    `key_conflicts`, `orphans` and `build_report`, and with any writes from the `also` callback,
    which runs just before the upserts. With `strict`, an invalid payload or a duplicate key raises
    `StrictValidationError` before anything is written. With `renew`, a run that predates a stored
    row overwrites that row's frozen columns.
    """
    spark, now = warehouse.spark, now or utc_now()
    with warehouse.transaction() as draft, ScratchSpace(spark) as scratch:
        if from_scratch:
            draft.properties[APPLIED_RUNS] = {}
            for table in tables.SILVER_TABLES:
                draft.clear(table)
        run_filter = (
            _is_pending_run(draft) if runs is None else col("run_id").isin(list(runs))
        )
        if until is not None:
            run_filter &= col("run_id") <= until

        def stage_typed_rows(entity: Entity) -> tuple[DataFrame, dict]:
            typed_df = payloads.typed(entity, draft.read(entity.raw).filter(run_filter))
            return scratch.stage_measured(typed_df, runs=collect_set("run_id"))

        staged = run_concurrently(
            spark, *(partial(stage_typed_rows, entity) for entity in ENTITIES)
        )
        typed = {entity: df for entity, (df, _) in zip(ENTITIES, staged)}
        run_ids = sorted(
            {run_id for _, metrics in staged for run_id in metrics["runs"]}
        )
        if not run_ids:
            return []
        if strict:
            run_checks.refuse_bad_runs(run_checks.compute_strict_results(typed))
        if also:
            also(draft, typed)

        _write_all_tables(draft, scratch, typed, run_ids, now, renew)
        last_writes = draft.last_writes(tables.RAW_TABLES)
        draft.properties.setdefault(APPLIED_RUNS, {}).update(
            {r: last_writes.get(r) for r in run_ids}
        )
    log.info("silver: applied %d runs, the last being %s", len(run_ids), run_ids[-1])
    return run_ids


def update_table(
    warehouse: Warehouse, target: UpsertTarget, now: datetime | None = None
) -> None:
    """Upsert the full bronze history into one silver table, recording rejects and key conflicts."""
    spark, entity = warehouse.spark, target.entity
    with warehouse.transaction() as draft, ScratchSpace(spark) as scratch:
        typed_df = scratch.stage(payloads.typed(entity, draft.read(entity.raw)))
        write_actions = [
            partial(
                upsert,
                draft,
                scratch,
                target,
                target.history(typed_df),
                now or utc_now(),
            ),
            partial(draft.patch, tables.QUARANTINE, quarantined({entity: typed_df})),
        ]
        if target in (LINKS, MARKETS):
            write_actions.append(
                partial(
                    draft.patch,
                    tables.KEY_CONFLICTS,
                    _find_key_conflicts({entity: typed_df}),
                )
            )
        run_concurrently(spark, *write_actions)


def upsert(
    draft: Transaction,
    scratch: ScratchSpace,
    target: UpsertTarget,
    history: DataFrame,
    now: datetime,
    renew: bool = True,
    retraction: Retraction | None = None,
) -> DataFrame:
    """Write the rows that `history` changes and return the `upsert_in_order` result for all keys.

    Older versions are looked up only if a replacement row has a different key or is invalid.
    """
    key_columns = list(target.table.key)
    retracted_df = None
    keys_df = history.select(key_columns)
    if retraction:
        missing_df = retraction.replaced.join(
            history, [*key_columns, "source"], "left_anti"
        )
        missing_df, missing_count = scratch.stage_counted(
            missing_df.select(*key_columns, "source")
        )
        if missing_count:
            retracted_df = missing_df
            retracted_keys_df = missing_df.select(key_columns).distinct()
            remaining_df = semi_join(
                retraction.history_of(retracted_keys_df), retracted_keys_df
            )
            history = history.unionByName(remaining_df)
            keys_df = keys_df.union(retracted_keys_df)

    stored_df = draft.read(target.table, keys=keys_df)
    result_df, metrics = scratch.stage_measured(
        upsert_in_order(
            stored_df, history, key_columns, target.refreshed, now, renew, retracted_df
        ),
        written=count_if("is_written"),
    )
    if metrics["written"]:
        draft.patch(target.table, result_df.filter("is_written"))
    return result_df


def quarantined(typed: TypedFrames) -> DataFrame:
    """Union the rejected rows of the given entities, rebalanced for reasonable file sizes."""
    rejected_df = union_all(
        payloads.get_rejected_rows(entity, df) for entity, df in typed.items()
    )
    return rejected_df.hint("rebalance", "run_id")


def count_rejected_payloads(typed: TypedFrames) -> DataFrame:
    """Return partial `rejected` counts per run and table, zero-filled, for the caller to sum."""
    table_labels = array(*(lit(target.label) for target in TARGETS))
    return (
        union_all(
            typed[target.entity].selectExpr(
                "run_id", f"'{target.label}' AS origin", "readable"
            )
            for target in (SERIES, EVENTS, MARKETS)
        )
        .groupBy("run_id", "origin")
        .agg(count_if(~col("readable")).alias("unreadable"))
        .withColumn("table_name", explode(table_labels))
        .selectExpr(
            "run_id", "table_name", "if(origin = table_name, unreadable, 0) AS rejected"
        )
    )


def _find_key_conflicts(typed: TypedFrames) -> DataFrame:
    return run_checks.key_conflicts(typed).hint("rebalance", "run_id")


def _is_pending_run(version: Version) -> Column:
    last_writes = version.last_writes(tables.RAW_TABLES)
    applied_runs = version.properties.get(APPLIED_RUNS, {})
    return ~col("run_id").isin(
        [
            run_id
            for run_id, applied_write in applied_runs.items()
            if applied_write == last_writes.get(run_id)
        ]
    )


def _write_all_tables(
    draft: Transaction,
    scratch: ScratchSpace,
    typed: TypedFrames,
    runs: list[str],
    now: datetime,
    renew: bool,
) -> None:
    history = {target: target.history(typed[target.entity]) for target in TARGETS}
    retractions = {MARKETS: _get_market_retraction(draft, scratch, typed, runs)}
    parent_dfs = (
        draft.read(EVENTS.table, keys=history[MARKETS].select("event_id")),
        draft.read(SERIES.table, keys=history[LINKS].select("series_id")),
    )

    def upsert_target(target: UpsertTarget) -> DataFrame:
        return upsert(
            draft, scratch, target, history[target], now, renew, retractions.get(target)
        )

    outcomes = run_concurrently(
        draft.spark,
        *(partial(upsert_target, target) for target in TARGETS),
        lambda: draft.replace(tables.QUARANTINE, quarantined(typed), runs),
        lambda: draft.replace(tables.KEY_CONFLICTS, _find_key_conflicts(typed), runs),
        lambda: draft.replace(
            tables.ORPHANS, run_checks.orphans(typed, *parent_dfs), runs
        ),
    )
    draft.patch(
        tables.BUILD_REPORT,
        _build_run_report(typed, history, dict(zip(TARGETS, outcomes))),
    )


def _get_market_retraction(
    draft: Transaction, scratch: ScratchSpace, typed: TypedFrames, runs: list[str]
) -> Retraction | None:
    """Return a retraction for markets last sourced from runs that are being reapplied, if any.

    Reloading a run replaces its markets.
    """
    reapplied_runs = [
        run_id for run_id in runs if run_id in draft.properties.get(APPLIED_RUNS, {})
    ]
    if not reapplied_runs:
        return None
    reloaded_df = typed[MARKETS.entity].filter(col("run_id").isin(reapplied_runs))
    sources_df = reloaded_df.selectExpr(
        "struct(run_id, entity_id, row_id) AS last_source"
    )
    keys_df = scratch.stage(
        draft.candidates(MARKETS.table, sources_df).select("condition_id")
    )
    replaced_df = draft.read(MARKETS.table, keys=keys_df).filter(
        col("last_source.run_id").isin(reapplied_runs)
    )
    known_runs = [*draft.properties[APPLIED_RUNS], *runs]

    def read_full_history(_: DataFrame) -> DataFrame:
        bronze_df = draft.read(tables.RAW_MARKETS, known_runs)
        return MARKETS.history(payloads.typed(MARKETS.entity, bronze_df))

    return Retraction(
        replaced_df.withColumnRenamed("last_source", "source"), read_full_history
    )


def _build_run_report(
    typed: TypedFrames,
    history: Mapping[UpsertTarget, DataFrame],
    outcomes: Mapping[UpsertTarget, DataFrame],
) -> DataFrame:
    """Count inserted keys, updated keys and rejected payloads per run and table."""

    def select_keys(target: UpsertTarget, df: DataFrame, run_expr: str) -> DataFrame:
        key_expr = f"array({', '.join(target.table.key)}) AS key"
        return df.selectExpr(f"'{target.label}' AS table_name", key_expr, run_expr)

    first_run_expr = "coalesce(stored_from, first_source.run_id) AS began"
    incoming_key_dfs = [
        select_keys(target, history[target], "source.run_id") for target in TARGETS
    ]
    upserted_df = (
        union_all(
            [
                *incoming_key_dfs,
                *(
                    select_keys(target, outcomes[target], first_run_expr)
                    for target in TARGETS
                ),
            ]
        )
        .groupBy("table_name", "key")
        .agg(collect_set("run_id").alias("runs"), F.min("began").alias("began"))
        .selectExpr("table_name", "began", "explode(runs) AS run_id")
        .selectExpr(
            "run_id",
            "table_name",
            "int(run_id = began) AS inserted",
            "int(run_id != began) AS updated",
        )
    )
    return sum_by_key(
        [upserted_df, count_rejected_payloads(typed)], ["run_id", "table_name"]
    )
