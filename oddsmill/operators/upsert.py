"""Upserts that update selected columns of an existing row and leave the others frozen."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from oddsmill.operators.grouping import merge_first_and_last


def _outer_join_by_key(
    existing_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join on `key`, with each side's row packed into the struct `old` or `new`."""
    old_df = existing_df.select(*key, struct("*").alias("old"))
    new_df = incoming_df.select(*key, struct("*").alias("new"))
    return old_df.join(new_df, list(key), "full")


def _build_merge_exprs(columns: Sequence[str], use_new_condition: str) -> list[str]:
    return [
        f"if({use_new_condition}, new.{name}, old.{name}) AS {name}" for name in columns
    ]


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    update_cols: Collection[str],
) -> DataFrame:
    """Insert new keys and overwrite the `update_cols` of existing keys, even with nulls.

    `incoming_df` must have the columns of `existing_df` and at most one row per key.
    """
    frozen_cols = [
        name for name in existing_df.columns if name not in (*key, *update_cols)
    ]
    return _outer_join_by_key(existing_df, incoming_df, key).selectExpr(
        *key,
        *_build_merge_exprs(frozen_cols, "old IS NULL"),
        *_build_merge_exprs(list(update_cols), "new IS NOT NULL"),
    )


def compute_diff(
    existing_df: DataFrame, desired_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the changes that turn `existing_df` into `desired_df`, with `change` and `is_removed`.

    `change` is "insert", "update" or "delete". Unchanged rows are omitted; comparison is null-safe.
    """
    desired_df = desired_df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in existing_df.dtypes)
    )
    return (
        _outer_join_by_key(existing_df, desired_df, key)
        .filter("NOT (old <=> new)")
        .selectExpr(
            *(name if name in key else f"new.{name}" for name in existing_df.columns),
            "if(old IS NULL, 'insert', if(new IS NULL, 'delete', 'update')) AS change",
            "new IS NULL AS is_removed",
        )
    )


def upsert_in_order(
    existing_df: DataFrame,
    history_df: DataFrame,
    key: Sequence[str],
    update_cols: Collection[str],
    now: datetime,
    update_frozen: bool = True,
    deleted_versions: DataFrame | None = None,
) -> DataFrame:
    """Upsert any number of versions per key, as if applied sequentially in `source` order.

    `update_cols` take their values from the last version and the frozen columns from the first.
    Each row tracks both in `first_source` and `last_source`, so the operation is idempotent and the
    history may be applied in batches, in any order. An existing row without sources counts as older
    than any version. If `update_frozen` is false, existing rows always keep their frozen columns.

    `deleted_versions` holds the key and `source` of previously applied versions that no longer
    exist. For those keys, `history_df` must contain all remaining versions. With `update_frozen`,
    a row that has no remaining version is marked for deletion.

    Returns every key from either side. `is_written` flags changed rows, whose `ingested_at` is set
    to `now`, and `is_removed` flags rows to delete. `stored_from` is the run id of an existing row's
    first version: empty if the row predates all runs, and null for a new row.
    """
    latest_cols = [*update_cols, "last_source"]
    frozen_cols = [
        name
        for name in existing_df.columns
        if name not in (*key, *latest_cols, "ingested_at")
    ]
    versions = history_df.withColumnRenamed("source", "first_source")
    versions = versions.selectExpr(
        *key, *frozen_cols, *update_cols, "first_source AS last_source"
    )
    joined_df = _outer_join_by_key(
        existing_df,
        merge_first_and_last(versions, key, ["first_source"], from_last=latest_cols),
        key,
    )

    first_deleted = last_deleted = "false"
    if deleted_versions is not None:
        deleted_range = deleted_versions.groupBy(*key).agg(
            F.min("source").alias("_min"), F.max("source").alias("_max")
        )
        joined_df = joined_df.join(deleted_range, list(key), "left")
        first_deleted = "old.first_source = _min"
        last_deleted = "old.last_source = _max"

    def any_changed(columns: Sequence[str]) -> str:
        return (
            "NOT ("
            + " AND ".join(f"new.{name} <=> old.{name}" for name in columns)
            + ")"
        )

    replaces_first = f"old IS NULL OR {update_frozen} AND ({first_deleted} OR new.first_source <= old.first_source)"
    replaces_last = f"old.last_source IS NULL OR {last_deleted} OR new.last_source >= old.last_source"
    flagged_df = joined_df.selectExpr(
        "*",
        f"(new IS NOT NULL AND ({replaces_first}) AND {any_changed(frozen_cols)}) IS TRUE AS is_first",
        f"(new IS NOT NULL AND ({replaces_last}) AND {any_changed(latest_cols)}) IS TRUE AS is_last",
        f"(new IS NULL AND {last_deleted}) IS TRUE AS is_unsourced",
        f"(new IS NULL AND {update_frozen} AND {first_deleted}) IS TRUE AS is_removed",
    )
    written_at = when(col("is_first") | col("is_last"), lit(now))
    return flagged_df.withColumn(
        "ingested_at", coalesce(written_at, "old.ingested_at")
    ).selectExpr(
        *key,
        *_build_merge_exprs(frozen_cols, "is_first"),
        *_build_merge_exprs(list(update_cols), "is_last"),
        *_build_merge_exprs(["last_source"], "is_last OR is_unsourced"),
        "ingested_at",
        "is_first OR is_last OR is_unsourced OR is_removed AS is_written",
        "is_removed",
        "if(old IS NULL, NULL, coalesce(old.first_source.run_id, '')) AS stored_from",
    )
