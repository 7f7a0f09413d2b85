"""Deduplication and aggregation operators that return one row per key.

All of them are plain aggregations, so partial aggregation reduces each task's rows for a hot key
to a single row before the shuffle, and no task has to buffer an entire group.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, min_by, struct

from oddsmill.operators.rows import union_all


def merge_first_and_last(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    from_last: Collection[str],
) -> DataFrame:
    """Merge each key's rows, taking `from_last` from the last row and the rest from the first."""
    value_cols = [name for name in df.columns if name not in key_cols]
    agg_specs = {
        "_first": (min_by, [name for name in value_cols if name not in from_last]),
        "_last": (max_by, [name for name in value_cols if name in from_last]),
    }
    agg_exprs = {
        alias: agg_fn(struct(*names), struct(*order_by)).alias(alias)
        for alias, (agg_fn, names) in agg_specs.items()
        if names
    }
    aggregated = df.groupBy(*key_cols).agg(*agg_exprs.values())
    return aggregated.selectExpr(
        *key_cols, *(f"{alias}.*" for alias in agg_exprs)
    ).selectExpr(*df.columns)


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order_by`."""
    return merge_first_and_last(df, key_cols, order_by, from_last=())


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row according to `order_by`."""
    return merge_first_and_last(df, key_cols, order_by, from_last=df.columns)


def sum_by_key(dfs: Iterable[DataFrame], key_cols: Sequence[str]) -> DataFrame:
    """Union the DataFrames and sum each non-key column by key, treating missing values as 0.

    This replaces a chain of full outer joins between aggregates with a single shuffle.
    """
    combined = union_all(dfs)
    measures = (name for name in combined.columns if name not in key_cols)
    return combined.groupBy(*key_cols).agg(
        *(expr(f"coalesce(sum({m}), 0) AS {m}") for m in measures)
    )
