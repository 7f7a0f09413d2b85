"""Data quality reports for a data directory or a warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oddsmill import tables
from oddsmill.ingest.id_list import parse_id_lines
from oddsmill.operators.rows import union_all
from oddsmill.quality import audits, constraints, gate, run_checks
from oddsmill.session import run_concurrently
from oddsmill.silver import build
from oddsmill.silver.payloads import EVENTS, MARKETS, SERIES, read_typed_entities
from oddsmill.sources.folders import make_table_reader
from oddsmill.sources.scratch import stage


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check silver for empty tables, null keys, orphans and multiple primary series."""
    return gate.report(make_table_reader(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique key and not-null constraint violations in each stored table."""
    return constraints.count_violations(make_table_reader(spark, data_dir))


def quality_gate_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the not-empty checks per run, catching failures that table-level checks would miss."""
    read_table = make_table_reader(spark, data_dir)
    return run_checks.check_runs_not_empty(
        read_typed_entities(read_table), read_table(tables.ETL_RUNS)
    )


def silver_strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which runs strict mode would reject, and the first check that each one fails."""
    return run_checks.compute_strict_results(
        read_typed_entities(make_table_reader(spark, data_dir))
    )


def silver_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that are duplicated within a run, with their bronze source ids."""
    typed = read_typed_entities(make_table_reader(spark, data_dir), (EVENTS, MARKETS))
    return run_checks.key_conflicts(typed, list_sources=True)


def silver_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markets and links that a run would write without a parent event or series."""
    read_table = make_table_reader(spark, data_dir)
    id_columns = {
        SERIES: ("series_id",),
        EVENTS: ("row_id", "entity_id", "event_id", "series_ids"),
        MARKETS: ("condition_id", "event_id"),
    }
    typed = {
        e: df.select("run_id", "readable", *id_columns[e])
        for e, df in read_typed_entities(read_table).items()
    }
    staged_dfs = run_concurrently(spark, *(partial(stage, df) for df in typed.values()))
    return run_checks.orphans(
        dict(zip(typed, staged_dfs)),
        read_table(tables.SILVER_EVENTS),
        read_table(tables.SILVER_SERIES),
    )


def multiple_primary_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with multiple primary series, and the volume a naive join would overcount."""
    read_table = make_table_reader(spark, data_dir)
    return audits.find_multiple_primary_series(
        read_table(tables.SILVER_EVENT_SERIES), read_table(tables.SILVER_MARKETS)
    )


def frozen_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale silver values in columns that upserts never update, such as game start time."""
    read_table = make_table_reader(spark, data_dir)
    return union_all(
        audits.find_frozen_column_drift(
            target, read_table(target.entity.raw), read_table(target.table)
        )
        for target in (build.EVENTS, build.MARKETS)
    )


def markets_with_several_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markets listed under multiple events; the marts attribute their volume to only one."""
    return audits.find_multi_parent_markets(
        make_table_reader(spark, data_dir)(tables.RAW_MARKETS)
    )


def event_volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much summed market volumes exceed the source's reported volume for each event."""
    read_table = make_table_reader(spark, data_dir)
    return audits.reconcile_volumes(
        read_table(tables.SILVER_EVENTS), read_table(tables.SILVER_MARKETS)
    )


def id_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each requested event through bronze, the dead-letter table and silver."""
    read_table = make_table_reader(spark, data_dir)
    return audits.compute_event_coverage(
        parse_id_lines(read_table(tables.ID_LIST_LINES)),
        read_table(tables.RAW_EVENTS),
        read_table(tables.FETCH_ERRORS),
        read_table(tables.SILVER_EVENTS),
    )
