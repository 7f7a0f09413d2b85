"""DataFrame helpers for estimating sizes and tuning plans with expensive per-row work."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

# Below this many stored bytes per core, a scan may have too few row groups to keep all cores busy.
SPREAD_BYTES_PER_CORE = 32 << 20
# Compressed JSON of this size takes about as long to parse as a task takes to start.
MIN_BYTES_PER_TASK = 256 << 10


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, without running a job."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_source_bytes(frame: DataFrame) -> int:
    """Return the total stored size of a DataFrame's sources, without running a job.

    `estimated_bytes` assumes a fixed string length, so it can be 10x too low for a column of long
    ids selected from a wide table. This function overestimates instead.
    """
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def spread(frame: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input across the cores before parsing. Large inputs are not shuffled.

    Pass the grouping `key` of a downstream aggregation to save that step its own shuffle.
    """
    if frame.isStreaming:
        return frame
    size_bytes = estimated_bytes(frame)
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    should_repartition = (
        num_partitions > 1 and size_bytes < num_cores * SPREAD_BYTES_PER_CORE
    )
    return frame.repartition(num_partitions, *key) if should_repartition else frame


def with_column_evaluated_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed exactly once per row.

    Predicate pushdown inlines projected expressions into the filter, which would parse a document
    again for each condition. Wrapping the expression in a generator prevents this.
    """
    return frame.withColumn(name, explode(array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
