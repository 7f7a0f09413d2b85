"""Incremental updates to the build report, key conflicts and orphans from streamed responses.

Each micro-batch adds the contribution of its bronze rows and retracts that of the rows they replace.
Findings caused by out-of-order arrival are therefore cleared later, and replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit

from oddsmill.operators.grouping import sum_by_key
from oddsmill.operators.rows import union_all
from oddsmill.operators.upsert import compute_diff
from oddsmill.quality import run_checks
from oddsmill.session import run_concurrently
from oddsmill.silver.build import (
    EVENTS,
    MARKETS,
    SERIES,
    TARGETS,
    UpsertTarget,
    count_rejected_payloads,
)
from oddsmill.silver.payloads import TypedFrames
from oddsmill.sources.folders import TableReader
from oddsmill.streaming.bronze import MicroBatch
from oddsmill.tables import BUILD_REPORT, KEY_CONFLICTS, ORPHANS, Table

# Per-run write counts for each silver key and each (condition_id, event_id) pair.
KEY_COUNTS = Table(
    "streaming",
    "key_counts",
    KEY_CONFLICTS.key,
    KEY_CONFLICTS.columns,
    partition="run_id",
)
_MARKET_EVENT = "market_event"
_CONFLICT_TABLES_FILTER = "table_name IN ('markets', 'event_series')"

UpsertOutcomes = Mapping[UpsertTarget, Future[DataFrame]]


class BatchFindings:
    """Data quality findings for a micro-batch whose `incoming` typed rows replace `retracted` rows."""

    def __init__(
        self, batch: MicroBatch, incoming: TypedFrames, retracted: TypedFrames
    ):
        self._batch = batch
        self._draft = batch.draft
        key = list(KEY_COUNTS.key)
        retractions_df = count_rejected_payloads(retracted).withColumn(
            "rejected", -col("rejected")
        )
        self._rejected = count_rejected_payloads(incoming).union(retractions_df)

        deltas_df = _get_written_keys(incoming, 1).union(
            _get_written_keys(retracted, -1)
        )
        revisions_df = batch.draft.revisions(
            KEY_COUNTS, deltas_df.select(key), batch.runs
        )
        prev_count = expr(
            "coalesce(max_by(if(is_removed, 0, occurrences), revision), 0L) AS was"
        )
        counts_df = (
            union_all([deltas_df, revisions_df])
            .groupBy(key)
            .agg(F.sum("step").alias("step"), prev_count)
        )
        self._counts, self._any_moved = batch.scratch.stage_counted(
            counts_df.filter("step != 0").selectExpr("*", "was + step AS occurrences")
        )

    def refuse_bad_runs(self) -> None:
        """Raise `StrictValidationError` if the batch adds an unparseable payload or a duplicate key."""
        conflicts_df = self._counts.filter(
            f"{_CONFLICT_TABLES_FILTER} AND occurrences > 1"
        )
        run_checks.refuse_bad_runs(
            run_checks.get_recorded_strict_results(self._rejected, conflicts_df)
        )

    def write(self, outcomes: UpsertOutcomes) -> None:
        """Update each findings table as soon as the silver upserts it depends on have completed."""
        write_tasks = [lambda: self._write_report(outcomes)]
        if self._any_moved:
            conflicts_df = self._counts.filter(
                f"{_CONFLICT_TABLES_FILTER} AND greatest(was, occurrences) > 1"
            )
            write_tasks += [
                lambda: self._patch(KEY_COUNTS, self._counts, least=1),
                lambda: self._patch(KEY_CONFLICTS, conflicts_df, least=2),
                lambda: self._write_orphans(outcomes),
            ]
        run_concurrently(self._draft.spark, *write_tasks)

    def _patch(self, table: Table, counts_df: DataFrame, least: int) -> None:
        self._draft.patch(
            table, counts_df.selectExpr("*", f"occurrences < {least} AS is_removed")
        )

    def _write_report(self, outcomes: UpsertOutcomes) -> None:
        """Update the build report. A key counts as an insert in its first run, else as an update."""
        key_deltas_df = self._counts.filter(
            col("table_name") != _MARKET_EVENT
        ).selectExpr(
            "run_id", "table_name", "int(occurrences > 0) - int(was > 0) AS updated"
        )
        first_run_deltas = (
            "stored_from, -1, if(is_removed, NULL, first_source.run_id), 1"
        )
        upserted_dfs = {target: future.result() for target, future in outcomes.items()}
        inserted_df = union_all(
            df.selectExpr(
                f"'{target.label}' AS table_name",
                f"stack(2, {first_run_deltas}) AS (run_id, n)",
            )
            for target, df in upserted_dfs.items()
        ).selectExpr("run_id", "table_name", "n AS inserted", "-n AS updated")

        delta_dfs = [key_deltas_df, inserted_df.filter("run_id != ''"), self._rejected]
        report_df = sum_by_key(
            [self._draft.read(BUILD_REPORT), *delta_dfs], BUILD_REPORT.key
        )
        self._draft.replace(BUILD_REPORT, report_df)

    def _write_orphans(self, outcomes: UpsertOutcomes) -> None:
        """Recheck child rows that were added or removed, or whose parent's first run changed."""
        txn, scratch = self._draft, self._batch.scratch
        first_run_expr = (
            "if(is_removed, NULL, coalesce(first_source.run_id, '')) AS known_from"
        )
        events_df = outcomes[EVENTS].result()
        series_df = outcomes[SERIES].result()
        parents_df = run_checks.to_parent_rows(
            events_df, series_df, "stored_from", first_run_expr
        )
        changed_df = parents_df.filter("NOT (stored_from <=> known_from)").select(
            "relation", "parent_id"
        )
        candidate_dfs = [
            _get_child_keys(self._counts),
            txn.read(ORPHANS, keys=changed_df),
        ]

        # Children from runs outside this batch can only become orphans if their parent was removed
        # or its first run is now a later one.
        retracted_df = parents_df.filter(
            "stored_from != '' AND (known_from <= stored_from) IS NOT TRUE"
        )
        if not retracted_df.isEmpty():
            parent_keys_df = retracted_df.selectExpr("parent_id AS key_2")
            candidate_dfs.append(
                _get_child_keys(
                    self._batch.before.read(KEY_COUNTS, keys=parent_keys_df)
                )
            )

        is_removed = bool_or(coalesce("is_gone", lit(False))).alias("is_gone")
        children_df = scratch.stage(
            union_all(candidate_dfs).groupBy(*ORPHANS.key).agg(is_removed)
        )
        stored_parents_df = run_checks.get_stored_parents(
            txn.read(
                EVENTS.table, keys=children_df.selectExpr("parent_id AS event_id")
            ),
            txn.read(
                SERIES.table, keys=children_df.selectExpr("parent_id AS series_id")
            ),
        )
        new_orphans_df = run_checks.find_orphans(
            children_df.filter("NOT is_gone"), stored_parents_df
        )
        old_orphans_df = txn.read(ORPHANS, keys=children_df.select(*ORPHANS.key))
        txn.patch(ORPHANS, compute_diff(old_orphans_df, new_orphans_df, ORPHANS.key))


def build_audit_report(read_table: TableReader) -> DataFrame:
    """Return the build report with conflict and orphan counts and each run's strict check result."""
    report_df = read_table(BUILD_REPORT)
    conflicts_df = read_table(KEY_CONFLICTS)
    child_table_expr = (
        f"if(relation = '{_MARKET_EVENT}', 'markets', 'event_series') AS table_name"
    )
    count_dfs = [
        report_df,
        conflicts_df.selectExpr("run_id", "table_name", "1 AS conflicts"),
        read_table(ORPHANS).selectExpr("run_id", child_table_expr, "1 AS orphans"),
    ]
    strict_results_df = run_checks.get_recorded_strict_results(report_df, conflicts_df)
    return sum_by_key(count_dfs, BUILD_REPORT.key).join(
        strict_results_df.select("run_id", "accepted", "failed_check"), "run_id"
    )


def _get_written_keys(typed_dfs: TypedFrames, delta: int) -> DataFrame:
    key_exprs = {
        target: [f"'{target.label}'", *(*target.table.key, "''")[:2]]
        for target in TARGETS
    }
    key_exprs[MARKETS] += [f"'{_MARKET_EVENT}'", "condition_id", "event_id"]
    return union_all(
        target.history(typed_dfs[target.entity])
        .selectExpr(
            "source.run_id", f"stack({len(exprs) // 3}, {', '.join(exprs)})", str(delta)
        )
        .toDF(*KEY_COUNTS.key, "step")
        for target, exprs in key_exprs.items()
    )


def _get_child_keys(counts_df: DataFrame) -> DataFrame:
    """Select market and event-series link keys, setting `is_gone` on those no longer in their run."""
    return counts_df.filter(
        col("table_name").isin(_MARKET_EVENT, "event_series")
    ).selectExpr(
        "run_id",
        f"if(table_name = '{_MARKET_EVENT}', table_name, 'link_series') AS relation",
        "key_1 AS child_id",
        "key_2 AS parent_id",
        "occurrences = 0 AS is_gone",
    )
