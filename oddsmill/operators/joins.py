"""Skew-aware joins, and semi joins that filter a large table without shuffling it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from oddsmill.operators.rows import estimated_bytes, get_source_bytes
from oddsmill.session import get_shuffle_partitions
from oddsmill.sources.scratch import stage

# A key is hot when it has more rows than the target size of one salt bucket.
SALT_BUCKETS_PER_PARTITION = 8
MIN_ROWS_PER_SALT_BUCKET = 100
# A single task handles smaller inputs quickly, so skew detection is skipped for them.
SALT_FROM_BYTES = 4 << 20
# Sizes refer to compressed files, so this leaves room for a 50x expansion in memory.
BROADCAST_BYTES = 4 << 20
# A larger side is only worth broadcasting if it is below this fraction of the other side's size.
MAX_BROADCAST_RATIO = 0.01
# This many keys per 64-bit word keeps the Bloom filter's false positive rate under 1%.
BLOOM_KEYS_PER_WORD = 4
# Minimum and maximum Bloom filter size, in words.
MIN_BLOOM_WORDS = 1 << 16
FILTER_WORDS = 1 << 21
# Skip the prefilter if the key source reaches this size and the table-to-keys ratio is below this.
PREFILTER_SKIP_MIN_BYTES = 4 << 20
PREFILTER_SKIP_RATIO = 2
# For smaller tables, a full scan is faster than file pruning.
PRUNE_FROM_BYTES = 64 << 20
# The same holds for tables smaller than this multiple of the key source's size.
FILE_PRUNING_MIN_RATIO = 8


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `fact_df` to a `lookup_df` with at most one row per key; `how` is "left" or "inner".

    A small lookup table is broadcast. Otherwise `salted_join` is used, unless `fact_df` is small.
    """
    if estimated_bytes(lookup_df) < BROADCAST_BYTES:
        return fact_df.join(broadcast(lookup_df), list(key), how)
    if estimated_bytes(fact_df) < SALT_FROM_BYTES:
        return fact_df.join(lookup_df, list(key), how)
    return salted_join(fact_df, lookup_df, key, spread_by, how)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join `fact_df` to a `lookup_df` with at most one row per key, salting hot keys to avoid skew.

    Rows of each hot key, including null, are salted by a hash of `spread_by`, and only hot keys'
    lookup rows are replicated. Adaptive query execution is not enough here: it splits a skewed
    join only if both sides come directly from a shuffle, and `lookup_df` is usually an aggregate.
    There cannot be more hot keys than salt buckets, which bounds the size of their broadcast.

    Hot keys are detected eagerly, with an extra scan of the keys of `fact_df`. Pass `sizes` if the
    per-key `count` of fact rows is already available.
    """
    key = list(key)
    num_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        fact_df.sparkSession
    )
    sizes = fact_df.groupBy(*key).count() if sizes is None else sizes
    observation = Observation()
    observed_df = sizes.observe(
        observation, F.sum("count").alias("rows"), F.max("count").alias("most")
    )
    frequent_keys = observed_df.filter(col("count") > MIN_ROWS_PER_SALT_BUCKET)
    candidate_keys = stage(frequent_keys.select(struct(*key).alias("_hot"), "count"))
    bucket_size = max(
        (observation.get["rows"] or 0) / num_buckets, MIN_ROWS_PER_SALT_BUCKET
    )
    if (observation.get["most"] or 0) <= bucket_size:
        return fact_df.join(lookup_df, key, how)

    hot_keys = candidate_keys.filter(col("count") > bucket_size).select(
        "_hot", ceil(col("count") / bucket_size).alias("_salts")
    )

    def add_salt_count(side: DataFrame) -> DataFrame:
        return side.join(broadcast(hot_keys), struct(*key) == col("_hot"), "left")

    num_salts = coalesce("_salts", lit(1))
    salted_df = add_salt_count(fact_df).withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated_df = add_salt_count(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop(
        "_hot", "_salts", "_salt"
    )


def hint_shuffle_if_large(side: DataFrame, other_side: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to `side` unless it is small, or tiny relative to `other_side`.

    Based on its own estimates, Spark would broadcast a large table's key column via the driver.
    """
    threshold = max(BROADCAST_BYTES, MAX_BROADCAST_RATIO * get_source_bytes(other_side))
    return side if get_source_bytes(side) < threshold else side.hint("merge")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match `keys` on all of its columns. Shuffle size scales with `keys`."""
    if get_source_bytes(keys) < BROADCAST_BYTES:
        return approx_semi_join(rows, keys)
    return prefilter_by_keys(rows, keys).join(
        keys.distinct().hint("merge"), keys.columns, "left_semi"
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows matching `keys`, filtering only if it is cheaper than shuffling.

    A Bloom filter costs two extra passes over the keys, a shuffle and a broadcast. That does not
    pay off unless `rows` is much larger than the key source.
    """
    key_bytes = get_source_bytes(keys)
    if (
        key_bytes >= PREFILTER_SKIP_MIN_BYTES
        and get_source_bytes(rows) < PREFILTER_SKIP_RATIO * key_bytes
    ):
        return rows
    return approx_semi_join(rows, keys)


def approx_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching `keys`, plus possible false positives.

    `rows` is never shuffled, so skew is not a concern. A small key set is broadcast. A larger one
    is counted and aggregated into a Bloom filter of two bytes per key. The filter size is capped,
    and beyond the cap only the false positive rate grows. `keys` must have the same column types
    as `rows`.
    """
    if get_source_bytes(keys) < BROADCAST_BYTES:
        return rows.join(broadcast(keys), keys.columns, "left_semi")
    num_words = min(
        max(keys.count() // BLOOM_KEYS_PER_WORD, MIN_BLOOM_WORDS), FILTER_WORDS
    )
    hash_expr = f"xxhash64({', '.join(keys.columns)})"
    word_index = expr(f"pmod({hash_expr}, {num_words})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_expr} >> {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def prune_files_by_keys(scan_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prune a scan to the files that may contain `keys`, found by reading only the key columns."""
    if estimated_bytes(scan_df) < max(
        PRUNE_FROM_BYTES, FILE_PRUNING_MIN_RATIO * get_source_bytes(keys)
    ):
        return scan_df
    file_path = col("_metadata.file_path")
    matched_df = approx_semi_join(scan_df.select(*keys.columns, file_path), keys)
    return scan_df.filter(
        file_path.isin(matched_df.agg(collect_set("file_path")).first()[0])
    )
