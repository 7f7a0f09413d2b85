"""Benchmark contamination detection using size-partitioned MinHash containment search.

A document contains a benchmark item if it has enough of the item's distinct word shingles.
Fixed-length signatures cannot detect this, because a short item is too small a fraction of a long
document to appear in its signature. Items are therefore partitioned by size, as in LSH Ensemble
(Zhu et al., 2016), and each partition determines the sketch size:

- An item's sketch is its k smallest shingle hashes. k exceeds the number of shingles that may be
  missing for the partition's largest item, so any document containing an item overlaps its sketch.
- A document's sketch is all of its hashes up to the largest hash in the partition's sketches. It
  grows with the document, and is skipped if the document is too small for the partition.

Candidate pairs that share enough min-hashes are verified against the actual word shingles, so
there are no false negatives or false positives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    inline,
    isnotnull,
    lit,
    octet_length,
    xxhash64,
)

from oddsmill.llm.batches import text_udf
from oddsmill.llm.documents import document_key, pack_row, text_or_empty
from oddsmill.llm.words import find_sorted, hash_shingles, hash_words, split_words
from oddsmill.operators.joins import lookup_join
from oddsmill.operators.ranking import hash_range_bucket, add_prefix_sums
from oddsmill.operators.rows import union_all
from oddsmill.sources.scratch import ScratchSpace, stage

# Minimum number of min-hashes that a contained item shares with the document. This keeps a single
# common phrase from producing a candidate.
MIN_SHARED_HASHES = 3


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Find all pairs of document and benchmark item with containment of at least `threshold`.

    `benchmark` needs `item_id` and `text` columns. Returns `doc_id`, `key`, `item_id` and
    `containment`, the fraction of the item's shingles present in the document. Words are lowercased
    runs of letters and digits. An item with fewer than `shingle_size` words must appear in full,
    and an item with no words never matches. Duplicate documents and items produce a single row; if
    several items share an id, the highest containment is used.

    Documents are not shuffled. Items are sent to the executors in indexes covering `index_bytes` of
    text each, so a larger benchmark requires multiple passes over the corpus.
    """
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    id_type = benchmark.select("item_id").schema[0].dataType.simpleString()
    match_dfs = []
    for items in _iter_item_blocks(benchmark, index_bytes):
        index = BenchmarkIndex(items, threshold, shingle_size)
        search = text_udf(
            index.search, f"array<struct<item_id: {id_type}, containment: double>>"
        )
        match_dfs.append(
            stage(docs.select(document_key(), inline(search(text_or_empty()))))
        )
    best = (
        union_all(match_dfs)
        .groupBy("key", "item_id")
        .agg(F.max("containment").alias("best"))
    )
    return best.selectExpr("key.doc_id", "key", "item_id", "best AS containment")


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add `contaminated`, `n_items` and the maximum `containment` (0 if there is no match).

    `matches` is the output of `find_benchmark_matches`.
    """
    match_stats = stage(
        matches.groupBy("key")
        .agg(count("*").alias("n_items"), F.max("containment").alias("containment"))
        .hint("rebalance")
    )
    new_columns = {
        "contaminated": isnotnull("n_items"),
        "n_items": coalesce("n_items", lit(0)),
        "containment": coalesce("containment", lit(0.0)),
    }
    keyed_docs = docs.select(document_key(), pack_row(docs, without=new_columns))
    return lookup_join(keyed_docs, match_stats, ["key"], spread_by="key").select(
        "row.*", *(value.alias(name) for name, value in new_columns.items())
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of `docs` for which `find_benchmark_matches` found no match."""
    flagged = flag_contaminated(docs.select("doc_id", "text", pack_row(docs)), matches)
    return flagged.filter("NOT contaminated").select("row.*")


class BenchmarkIndex:
    """MinHash index over a set of benchmark items, partitioned by item size."""

    def __init__(self, items: Sequence[tuple], threshold: float, shingle_size: int):
        self.items, self.threshold = items, threshold
        size_buckets = defaultdict(dict)
        for item_idx, words in enumerate(hash_words([text for _, text in items])):
            if width := min(shingle_size, len(words)):
                hashes = np.unique(hash_shingles(words, width))
                size_buckets[width, len(hashes).bit_length()][item_idx] = hashes
        self.partitions: dict[int, list[_SizePartition]] = defaultdict(list)
        for (width, _), item_hashes in size_buckets.items():
            self.partitions[width].append(_SizePartition(item_hashes, threshold))

    def search(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return, for each text, the `(item_id, containment)` of every item it contains."""
        results = []
        for text, words in zip(texts, hash_words(texts)):
            matches = []
            for width, partitions in self.partitions.items():
                hashes = np.sort(hash_shingles(words, width))
                candidates = [
                    item for part in partitions for item in part.candidates(hashes)
                ]
                if candidates:
                    matches += self._verified(text, candidates, width)
            results.append(matches)
        return results

    def _verified(
        self, text: str, candidates: Iterable[int], width: int
    ) -> Iterator[tuple]:
        doc_shingles = _shingles(text, width)
        for item_id, item_text in map(self.items.__getitem__, candidates):
            item_shingles = _shingles(item_text, width)
            overlap = len(item_shingles & doc_shingles)
            if overlap >= _min_shared_shingles(len(item_shingles), self.threshold):
                yield item_id, overlap / len(item_shingles)


class _SizePartition:
    """Inverted index from min-hashes to items whose sizes are within a factor of two."""

    def __init__(self, item_hashes: dict[int, np.ndarray], threshold: float):
        sizes = np.array([len(hashes) for hashes in item_hashes.values()])
        min_overlaps = np.array(
            [_min_shared_shingles(size, threshold) for size in sizes]
        )
        max_sketch_size = (sizes - min_overlaps).max() + MIN_SHARED_HASHES
        sketch_sizes = np.minimum(sizes, max_sketch_size)
        self.items = np.array(list(item_hashes))
        self.least_shared = sketch_sizes - (sizes - min_overlaps)
        self.least_document = min_overlaps.min()

        sketches = np.concatenate(
            [hashes[:max_sketch_size] for hashes in item_hashes.values()]
        )
        order = sketches.argsort()
        self.holders = np.repeat(np.arange(len(sizes)), sketch_sizes)[order]
        self.hashes, starts = np.unique(sketches[order], return_index=True)
        self.starts = np.append(starts, len(order))

    def candidates(self, hashes: np.ndarray) -> list[int]:
        """Return the indices of candidate items, given a document's sorted shingle hashes."""
        if len(hashes) < self.least_document:
            return []
        sketch = hashes[: hashes.searchsorted(self.hashes[-1], side="right")]
        hits = find_sorted(self.hashes, sketch)
        if not len(hits):
            return []
        postings = [
            self.holders[self.starts[i] : self.starts[i + 1]] for i in set(hits)
        ]
        item_indices, counts = np.unique(np.concatenate(postings), return_counts=True)
        return self.items[
            item_indices[counts >= self.least_shared[item_indices]]
        ].tolist()


def _iter_item_blocks(benchmark: DataFrame, index_bytes: int) -> Iterator[list[tuple]]:
    """Yield the items in blocks of about `index_bytes`. Always yields at least one block."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    sort_key = xxhash64("item_id", "text")
    size = octet_length("text") + 100
    offsets = add_prefix_sums(
        items, {"ahead": size}, hash_range_bucket(items, sort_key), [sort_key]
    )
    with ScratchSpace(benchmark.sparkSession) as scratch:
        staged, metrics = scratch.stage_measured(
            offsets.withColumn("block", floor(col("ahead") / index_bytes)),
            last=F.max("block"),
        )
        for block in range((metrics["last"] or 0) + 1):
            rows = (
                staged.filter(col("block") == block).select("item_id", "text").collect()
            )
            yield list(map(tuple, rows))


def _min_shared_shingles(size: int, threshold: float) -> int:
    """Return how many of `size` shingles must match to reach the threshold.

    The epsilon keeps floating-point error from rounding the result up by one.
    """
    return max(ceil(threshold * size - 1e-9), 1)


def _shingles(text: str, width: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    return set(zip(*(words[offset:] for offset in range(width))))
