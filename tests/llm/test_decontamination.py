"""Test containment search against a brute-force comparison of all document-item pairs."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from oddsmill.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from oddsmill.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    with_colliding_columns,
    words,
)
from tests.support import index_by_key, collect_rows, create_df_from_columns


def reference_shingles(text, width):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}


def reference_matches(docs, items, threshold="0.8"):
    shingled_items = [
        (
            item_id,
            next(
                filter(
                    None, (reference_shingles(text, width) for width in (5, 4, 3, 2, 1))
                ),
                None,
            ),
        )
        for item_id, text in items
    ]
    matches = {}
    for doc_id, text in docs:
        doc_shingles = set().union(
            *(reference_shingles(text, width) for width in range(1, 6))
        )
        for item_id, shingles in shingled_items:
            if shingles and Fraction(
                len(shingles & doc_shingles), len(shingles)
            ) >= Fraction(threshold):
                matches[doc_id, item_id] = len(shingles & doc_shingles) / len(shingles)
    return matches


def make_contaminated_corpus(seed):
    """Generate items of varying length and documents with full, truncated, edited or split copies."""
    rng = random.Random(seed)
    prompt = words(rng, 7)
    items = [words(rng, size) for size in (2, 3, 4, 5, 6, 9, 14, 19, 30, 70, 400)]
    items += [prompt + words(rng, size) for size in (1, 3, 8, 20)]
    docs = []
    for doc_id in range(300):
        item, filler = list(rng.choice(items)), words(rng, rng.choice([0, 20, 3_000]))
        offset = rng.randrange(len(item))
        edited = [*item[:offset], "edited", *item[offset + 1 :]]
        fragmented = item[offset:] + filler + item[: offset + 4]
        passage = rng.choice(
            [item, item[: len(item) - offset // 3], edited, fragmented, prompt]
        )
        docs.append((doc_id, " ".join(filler) + "\n" + "!! ".join(passage).upper()))
    return docs, [(item_id, " ".join(item)) for item_id, item in enumerate(items)]


def make_items_df(spark, items):
    return create_df_from_columns(
        spark, **dict(zip(["item_id", "text"], map(list, zip(*items))))
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "0.8", "1"])
def test_sketch_search_has_no_false_negatives_at_any_threshold(threshold):
    docs, items = make_contaminated_corpus(1)
    results = BenchmarkIndex(items, float(threshold), 5).search(
        [text for _, text in docs]
    )
    actual = {
        (doc_id, item_id): score
        for (doc_id, _), hits in zip(docs, results)
        for item_id, score in hits
    }
    assert actual == reference_matches(docs, items, threshold) and 50 < len(actual)


def test_benchmark_split_across_indexes_returns_same_matches(spark):
    docs, items = make_contaminated_corpus(2)
    matches = find_benchmark_matches(
        documents(spark, docs), make_items_df(spark, items), index_bytes=1_500
    )
    actual = {
        key: row["containment"]
        for key, row in index_by_key(matches, "doc_id", "item_id").items()
    }
    assert actual == reference_matches(docs, items)


def test_sample_contamination_flags_match_brute_force(spark, sample_dir):
    docs, items = (
        [
            tuple(row.values())[:2]
            for row in pq.read_table(f"{sample_dir}/{name}").to_pylist()
        ]
        for name in ("documents.parquet", "benchmark.parquet")
    )
    rows = index_by_key(benchmark_contamination(spark, sample_dir), "doc_id")
    flagged = {key for key, row in rows.items() if row["contaminated"]}
    assert len(rows) == len(docs) and flagged
    assert flagged == {doc_id for doc_id, _ in reference_matches(docs, items)}


def test_handles_edge_case_rows(spark):
    input_rows = make_edge_case_rows()
    passages = [input_rows[i][1][-150:].split(maxsplit=1)[1] for i in (3, 4, 4, 6, 8)]
    items = make_items_df(
        spark, [*zip([1, 2, 2, None, 3], passages), (4, None), (5, "?!")]
    )
    docs = with_colliding_columns(documents(spark, input_rows))
    matches = find_benchmark_matches(docs, with_colliding_columns(items))

    rows = collect_rows(flag_contaminated(docs, matches))
    flagged = sorted(
        (r["doc_id"] or 0, r["n_items"], r["containment"]) for r in rows if r["n_items"]
    )
    assert len(rows) == len(input_rows) and flagged == [
        (n, 1, 1.0) for n in (0, 4, 5, 5, 6)
    ]
    assert_columns_preserved(rows, "contaminated", "containment")
    clean_rows = collect_rows(drop_contaminated(docs, matches))
    assert sorted(row["doc_id"] or 0 for row in clean_rows) == [0, 1, 2, 3, 6, 7]
    assert_columns_preserved(clean_rows)


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, [(1, "some text")])
    items = make_items_df(spark, [(1, "some text")])
    assert collect_rows(find_benchmark_matches(docs.limit(0), items)) == []
    assert (
        drop_contaminated(docs, find_benchmark_matches(docs, items.limit(0))).count()
        == 1
    )
