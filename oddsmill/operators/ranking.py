"""Top-k, row numbering and prefix sums that avoid sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from oddsmill.operators.joins import lookup_join
from oddsmill.session import get_shuffle_partitions
from oddsmill.sources.scratch import stage

Order = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first `k` rows in the total order `order_by`, with `rank` as the first column.

    Each task emits at most k rows.
    """
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_k_per_group(df: DataFrame, group: str, order_by: Order, k: int) -> DataFrame:
    """Return the first `k` rows of each group in the total order `order_by`, with their `rank`.

    Spark applies the limit within each task before the shuffle (for k up to
    `windowGroupLimitThreshold`), so even a skewed group shuffles at most k rows per task.
    """
    rank = row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def add_row_numbers(
    df: DataFrame, order_by: Order, group: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based `row_no` within each group, following the total order `order_by`.

    Rows are range-partitioned and sorted, and each partition is numbered by its own task. The
    window that computes partition offsets only sees one summary row per partition and group.
    """
    partitioned_df = stage(
        df.repartitionByRange(*group, *order_by)
        .sortWithinPartitions(*group, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned_df.groupBy(*group, "_slice").agg(
        count("*").alias("size"), F.min("_serial").alias("start")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*group).orderBy("_slice")
    ) - col("size")
    offsets_df = partition_stats.select(
        *group, "_slice", (preceding_count - col("start")).alias("_shift")
    )
    return lookup_join(
        partitioned_df, offsets_df, [*group, "_slice"], spread_by="_serial"
    ).select(*df.columns, (col("_serial") + col("_shift")).alias("row_no"))


def add_prefix_sums(
    df: DataFrame,
    amounts: Mapping[str, Column | str],
    bucket: Column,
    order_by: Order,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in `amounts`, holding its exclusive prefix sum within the group.

    Rows are ordered by `bucket`, then by `order_by`. Each bucket is summed by one task, and the
    cross-bucket window only sees one row per bucket, so choose a bucket expression that splits even
    the largest group into small parts. `df` is read twice. Null group keys form their own group.
    """
    bucketed_df = df.withColumn("_band", struct(*group, bucket.alias("_place")))
    bucket_totals = bucketed_df.groupBy("_band").agg(
        *(F.sum(v).alias(name) for name, v in amounts.items())
    )
    group_window = Window.partitionBy(*(f"_band.{name}" for name in group)).orderBy(
        "_band._place"
    )
    bucket_window = Window.partitionBy("_band").orderBy(*order_by)

    def sum_preceding(amount: Column | str, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(amount).over(preceding_rows), lit(0))

    offsets = struct(
        *(sum_preceding(name, group_window).alias(name) for name in amounts)
    )
    prefix_sums = {
        name: col("_offsets")[name] + sum_preceding(v, bucket_window)
        for name, v in amounts.items()
    }
    joined_df = bucketed_df.join(
        bucket_totals.select("_band", offsets.alias("_offsets")), "_band"
    )
    return joined_df.withColumns(prefix_sums).drop("_band", "_offsets")


def hash_range_bucket(df: DataFrame, hash_col: Column) -> Column:
    """Map a 64-bit hash to equal-width, order-preserving buckets for `add_prefix_sums`."""
    num_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    return shiftright(hash_col, 64 - num_bits)


def split_into_batches(
    df: DataFrame,
    value_col: str,
    order_by: Order,
    batch_size: int,
    group: Sequence[str] = (),
) -> DataFrame:
    """Split each group's ordered values into `members` arrays of `batch_size`, keyed by `batch_no`."""
    numbered_df = add_row_numbers(df, order_by, group)
    sorted_values = sort_array(collect_list(struct("row_no", value_col)))
    return numbered_df.groupBy(
        *group, expr(f"row_no div {batch_size:d}").alias("batch_no")
    ).agg(sorted_values[value_col].alias("members"))
