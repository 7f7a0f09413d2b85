"""Per-run validation of bronze data before it is applied to silver.

Most checks take typed DataFrames keyed by entity, as returned by `payloads.read_typed_entities`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    least,
    lit,
    nullifzero,
    sort_array,
    when,
)

from oddsmill.operators.grouping import sum_by_key
from oddsmill.operators.joins import lookup_join
from oddsmill.operators.rows import union_all
from oddsmill.quality.gate import QualityError
from oddsmill.silver.payloads import EVENTS, MARKETS, SERIES, TypedFrames, links
from oddsmill.sources.scratch import stage
from oddsmill.tables import ORPHANS

# Listed in the order in which a run writes the silver tables.
STRICT_CHECKS = (
    "series_unreadable",
    "events_unreadable",
    "links_repeated",
    "markets_unreadable",
    "markets_repeated",
)


class StrictValidationError(QualityError):
    """Raised in strict mode when a run has an invalid payload or a duplicate key."""


def check_runs_not_empty(typed: TypedFrames, etl_runs_df: DataFrame) -> DataFrame:
    """Check that each run contains at least one valid series, event and market."""
    count_columns = {
        SERIES: "series_rows",
        EVENTS: "event_rows",
        MARKETS: "market_rows",
    }
    count_dfs = (
        typed[entity].selectExpr(
            "run_id", f"int(readable) AS {name}", "int(NOT readable) AS rejected_rows"
        )
        for entity, name in count_columns.items()
    )
    passed = least(*count_columns.values()) > 0
    return (
        sum_by_key(count_dfs, ["run_id"])
        .join(etl_runs_df.select("run_id", "status"), "run_id", "left")
        .select(
            "run_id",
            "status",
            *count_columns.values(),
            "rejected_rows",
            passed.alias("passed"),
        )
    )


def compute_strict_results(typed: TypedFrames) -> DataFrame:
    """Return whether each run passes strict validation and, if not, its first failed check."""
    series_ids_sql = "array_compact(series_ids)"
    markets_by_key = typed[MARKETS].groupBy(
        "run_id", expr("if(readable, condition_id, NULL) AS key")
    )
    violation_dfs = [
        typed[SERIES].selectExpr("run_id", "int(NOT readable) AS series_unreadable"),
        typed[EVENTS].selectExpr(
            "run_id",
            "int(NOT readable) AS events_unreadable",
            f"int(readable AND size({series_ids_sql}) > size(array_distinct({series_ids_sql}))) AS links_repeated",
        ),
        markets_by_key.count().selectExpr(
            "run_id",
            "if(key IS NULL, count, 0) AS markets_unreadable",
            "int(key IS NOT NULL AND count > 1) AS markets_repeated",
        ),
    ]
    return _summarize_violations(violation_dfs)


def get_recorded_strict_results(
    build_report_df: DataFrame, conflicts_df: DataFrame
) -> DataFrame:
    """Derive strict validation results from a job's `build_report` and `key_conflicts` tables."""
    unreadable_exprs = (
        f"if(table_name = '{name}', rejected, 0) AS {name}_unreadable"
        for name in ("series", "events", "markets")
    )
    duplicates_df = (
        conflicts_df.select("run_id", "table_name", "key_1")
        .distinct()
        .selectExpr(
            "run_id",
            "int(table_name = 'event_series') AS links_repeated",
            "int(table_name = 'markets') AS markets_repeated",
        )
    )
    return _summarize_violations(
        [build_report_df.selectExpr("run_id", *unreadable_exprs), duplicates_df]
    )


def _summarize_violations(violation_dfs: list[DataFrame]) -> DataFrame:
    failed_check = coalesce(*(when(col(name) > 0, name) for name in STRICT_CHECKS))
    violation_count = coalesce(*(nullifzero(name) for name in STRICT_CHECKS), lit(0))
    return sum_by_key(violation_dfs, ["run_id"]).select(
        "run_id",
        failed_check.isNull().alias("accepted"),
        failed_check.alias("failed_check"),
        violation_count.alias("offenders"),
        expr(" + ".join(STRICT_CHECKS)).alias("all_offenders"),
    )


def refuse_bad_runs(results_df: DataFrame) -> None:
    """Raise `StrictValidationError` for the oldest run that fails strict validation."""
    failed_run = results_df.filter("NOT accepted").orderBy("run_id").first()
    if failed_run:
        raise StrictValidationError(
            f"run {failed_run.run_id} stops at {failed_run.failed_check} "
            f"with {failed_run.offenders} of {failed_run.all_offenders} offenders"
        )


def key_conflicts(typed: TypedFrames, list_sources: bool = False) -> DataFrame:
    """Return the silver keys (condition ids and event-series pairs) duplicated within a run.

    `list_sources` collects each conflict's bronze ids into an array and is intended for reports.
    The build only counts duplicates, so that a hot key with millions of rows cannot make it fail.
    """
    key_dfs = []
    if MARKETS in typed:
        markets_df = typed[MARKETS].filter("readable")
        key_dfs.append(
            markets_df.selectExpr(
                "run_id", "'markets'", "condition_id", "''", "entity_id"
            )
        )
    if EVENTS in typed:
        link_exprs = ("run_id", "'event_series'", "event_id", "series_id", "entity_id")
        key_dfs.append(links(typed[EVENTS]).selectExpr(*link_exprs))

    key_columns = ("run_id", "table_name", "key_1", "key_2")
    keys_df = union_all(df.toDF(*key_columns, "entity_id") for df in key_dfs)
    keys_df = stage(keys_df) if list_sources else keys_df
    duplicates_df = (
        keys_df.groupBy(*key_columns)
        .agg(count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    if not list_sources:
        return duplicates_df
    conflicting_df = lookup_join(
        keys_df, duplicates_df, key_columns, spread_by="entity_id", how="inner"
    )
    source_ids = sort_array(collect_set("entity_id")).alias("source_ids")
    return conflicting_df.groupBy(*duplicates_df.columns).agg(source_ids)


def orphans(
    typed: TypedFrames, stored_events_df: DataFrame, stored_series_df: DataFrame
) -> DataFrame:
    """Return markets and links whose parent is not in silver, the same run or an earlier run."""
    events_df, series_df, markets_df = (
        typed[e].filter("readable") for e in (EVENTS, SERIES, MARKETS)
    )
    children_df = (
        markets_df.selectExpr("run_id", "'market_event'", "condition_id", "event_id")
        .union(
            links(events_df).selectExpr(
                "run_id", "'link_series'", "event_id", "series_id"
            )
        )
        .toDF(*ORPHANS.key)
    )
    incoming_parents_df = to_parent_rows(events_df, series_df, "run_id AS known_from")
    return find_orphans(
        children_df,
        get_stored_parents(stored_events_df, stored_series_df).union(
            incoming_parents_df
        ),
    )


def to_parent_rows(
    events_df: DataFrame, series_df: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Union events and series into (`relation`, `parent_id`) rows, plus extra SQL expressions."""
    return events_df.selectExpr(
        "'market_event' AS relation", "event_id AS parent_id", *extra_exprs
    ).union(series_df.selectExpr("'link_series'", "series_id", *extra_exprs))


def get_stored_parents(events_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Return silver events and series as parent rows, with their first run as `known_from`."""
    # The empty string sorts before every run id.
    return to_parent_rows(
        events_df, series_df, "coalesce(first_source.run_id, '') AS known_from"
    )


def find_orphans(children_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Return the child rows whose parent is missing or first appears in a later run."""
    join_keys = ("relation", "parent_id")
    first_seen_df = parents_df.groupBy(*join_keys).agg(
        F.min("known_from").alias("known_from")
    )
    return (
        lookup_join(children_df, first_seen_df, join_keys, spread_by="child_id")
        .filter("known_from IS NULL OR known_from > run_id")
        .selectExpr(*ORPHANS.key, "known_from IS NOT NULL AS resolved_later")
        .distinct()
    )
