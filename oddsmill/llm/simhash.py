"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

If two fingerprints are within a small Hamming distance, at least one of their 32-bit segments is
within half that distance. Each segment keys a hash table. A fingerprint probes the small Hamming
ball around each of its segments, and the candidates are verified on all 64 bits. Fingerprints are
deduplicated before the search.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    shiftrightunsigned,
    when,
)
from xxhash import xxh64_intdigest

from oddsmill.llm.batches import text_udf
from oddsmill.llm.classes import with_component_ids
from oddsmill.llm.documents import document_key, lookup_documents, text_or_empty
from oddsmill.operators.joins import salted_join
from oddsmill.sources.scratch import ScratchSpace, stage

HASH_SEED = 42
SEGMENT_BITS = 32
SHINGLE_BATCH_SIZE = 50_000
# Beyond this distance the Hamming balls contain tens of thousands of keys.
MAX_SUPPORTED_DISTANCE = 4


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of `text` as a long.

    The text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, including duplicates. A text with fewer than
    `shingle_words` words is one shingle, and a text with no words has fingerprint 0.
    """

    def compute_batch(texts: Sequence[bytes]) -> list[int]:
        return [_compute_simhash(text.lower().split(), shingle_words) for text in texts]

    return text_udf(compute_batch, "long")(text_or_empty().cast("binary"))


def find_near_duplicate_texts(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `key`, `fingerprint`, `component_id` and `kept` for each row.

    Fingerprints are linked when their Hamming distance is at most `max_distance`, with no false
    negatives. `component_id` is the smallest id in the connected component, and `kept` flags that
    document. Texts with no words are duplicates of each other. Rows with a null id are linked
    normally, but only represent a component that has no non-null ids, whose `component_id` is then
    null. Duplicate rows get the same result.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprints = docs.select(document_key(), fingerprint(shingle_words).alias("node"))
    rows = stage(fingerprints.withColumn("serial", monotonically_increasing_id()))
    with ScratchSpace(docs.sparkSession) as scratch:
        nodes = scratch.stage(
            rows.groupBy("node").agg(
                F.min("key").alias("first"), F.count("*").alias("count")
            )
        )
        links = find_hamming_links(nodes.select("node"), max_distance, scratch)
        duplicate_nodes = with_component_ids(nodes, links, scratch).filter(
            "count > 1 OR leader != first"
        )
        representatives = stage(duplicate_nodes.select("node", "leader"))
        clustered = salted_join(
            rows, representatives, ["node"], spread_by="serial", sizes=nodes
        )
    representative = coalesce("leader", "key")
    return clustered.select(
        "key.doc_id",
        "key",
        col("node").alias("fingerprint"),
        representative["doc_id"].alias("component_id"),
        (representative == col("key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_texts` cluster: the one with the smallest id."""
    representatives = find_near_duplicate_texts(
        docs, shingle_words, max_distance
    ).filter("kept")
    return lookup_documents(
        docs, document_key(), representatives.select("key").distinct()
    ).select("row.*")


def find_hamming_links(
    nodes: DataFrame,
    max_distance: int,
    scratch: ScratchSpace,
    max_bucket_rows: int = 32,
) -> DataFrame:
    """Return links (`a`, `b`) between the distinct longs in `node` that are within `max_distance`.

    The links give the same connected components as an all-pairs comparison. A hot bucket, with more
    than `max_bucket_rows` rows, is never compared pairwise. It is replaced in the hash tables by one
    null sentinel row, and its members, along with any fingerprints that match the sentinel, are
    passed to `_find_hot_bucket_links`.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_SUPPORTED_DISTANCE}")
    second_table_offset = 1 << SEGMENT_BITS
    segment_keys = array(
        col("node").bitwiseAND(second_table_offset - 1),
        shiftrightunsigned("node", SEGMENT_BITS) + second_table_offset,
    )
    entries = nodes.select("node", explode(segment_keys).alias("bucket"))
    bucket_sizes = scratch.stage(entries.groupBy("bucket").count())
    hot_buckets = bucket_sizes.filter(col("count") > max_bucket_rows)
    entries = scratch.stage(
        salted_join(entries, hot_buckets, ["bucket"], "node", sizes=bucket_sizes)
    )
    hash_tables = entries.filter("count IS NULL").unionByName(
        hot_buckets, allowMissingColumns=True
    )

    # A pair outside both Hamming balls differs in more than `max_distance` bits. For each pair of
    # buckets, only the one with the lower key probes the other.
    probe_masks = when(
        col("bucket") < second_table_offset,
        _hamming_ball_masks(SEGMENT_BITS, max_distance // 2),
    ).otherwise(_hamming_ball_masks(SEGMENT_BITS, (max_distance - 1) // 2))
    probes = (
        hash_tables.select("node", "bucket", explode(probe_masks).alias("flip"))
        .filter("bucket ^ flip >= bucket")
        .selectExpr("node AS a", "bucket ^ flip AS bucket")
    )
    candidates = probes.join(
        hash_tables.selectExpr("node AS b", "bucket"), "bucket"
    ).select("a", "b")
    matches_sentinel = isnull("a") != isnull("b")
    is_within_distance = expr("bit_count(a ^ b)").between(1, max_distance)
    matches = scratch.stage(candidates.filter(matches_sentinel | is_within_distance))

    hot_bucket_neighbours = matches.filter(matches_sentinel).select(coalesce("a", "b"))
    hot_bucket_nodes = (
        entries.filter("count IS NOT NULL")
        .select("node")
        .union(hot_bucket_neighbours)
        .distinct()
    )
    return matches.union(_find_hot_bucket_links(hot_bucket_nodes, max_distance)).filter(
        is_within_distance
    )


def _find_hot_bucket_links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints within `max_distance`, at a cost linear in their count regardless of density.

    Any two such fingerprints share a midpoint in Hamming space. Every fingerprint whose ball covers
    a point is within `max_distance` of the smallest fingerprint near that point, so linking to that
    representative preserves connectivity without enumerating all pairs.
    """

    def expand_hamming_ball(radius: int) -> DataFrame:
        with_masks = nodes.select(
            "node", explode(_hamming_ball_masks(64, radius)).alias("flip")
        )
        return with_masks.selectExpr("node AS a", "node ^ flip AS point")

    representatives = (
        expand_hamming_ball(max_distance // 2)
        .groupBy("point")
        .agg(F.min("a").alias("b"))
    )
    return (
        expand_hamming_ball(max_distance - max_distance // 2)
        .join(representatives, "point")
        .select("a", "b")
    )


def _hamming_ball_masks(num_bits: int, radius: int) -> Column:
    """Return all masks with at most `radius` of the lowest `num_bits` bits set, as signed longs."""
    bit_values = [1 << bit if bit < 63 else -(1 << bit) for bit in range(num_bits)]
    masks = (
        sum(set_bits)
        for count in range(radius + 1)
        for set_bits in combinations(bit_values, count)
    )
    return expr(f"array({', '.join(f'{mask}L' for mask in masks)})").cast("array<long>")


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[offset : offset + SHINGLE_BATCH_SIZE]
            for offset in range(start, start + width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])
