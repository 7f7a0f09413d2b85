"""Test the factorisation machine against its definition and quality scoring on held-out data."""

from __future__ import annotations

import math
import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oddsmill.llm.factorisation import FactorisationMachine
from oddsmill.llm.labelled import sample_labelled_examples
from oddsmill.llm.quality import fit_quality, filter_by_quality, score_quality
from oddsmill.llm.queries import quality_scores, toxicity_scores
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import index_by_key, collect_rows, create_df_from_columns


def test_sum_of_squares_form_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.3, (50, 5))
    values = rng.normal(size=9)
    indices = rng.permutation(50)[:9]
    pairs = combinations(zip(indices, values), 2)
    logit = 0.2 + weights[indices, 0] @ values
    logit += sum(weights[i, 1:] @ weights[j, 1:] * x * y for (i, x), (j, y) in pairs)
    probability = FactorisationMachine(0.2, weights).probability((indices, values))
    assert probability == pytest.approx(1 / (1 + math.exp(-logit)))


def test_learns_nonlinear_interaction_between_metadata_and_text(spark):
    rng = random.Random(2)
    texts = [
        generate_text(rng).upper() if n % 2 else generate_text(rng) for n in range(600)
    ]
    docs = documents(
        spark, [(n, text, "ab"[n // 2 % 2]) for n, text in enumerate(texts)]
    )
    true_labels = [int(n % 2 == n // 2 % 2) for n in range(600)]
    labels = create_df_from_columns(
        spark, doc_id=list(range(400)), quality=true_labels[:400]
    )
    rows = index_by_key(
        score_quality(docs, fit_quality(docs, labels, metadata=["source"])), "doc_id"
    )
    assert (
        np.mean([round(rows[n]["score"]) == true_labels[n] for n in range(400, 600)])
        > 0.95
    )


def test_sample_scores_are_accurate_on_held_out_rows(spark, sample_dir):
    rows = index_by_key(quality_scores(spark, sample_dir), "doc_id")
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows.values())
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out_rows = [
        rows[row["doc_id"]] | row for row in labels if rows[row["doc_id"]]["held_out"]
    ]
    assert np.mean([row["predicted"] == row["quality"] for row in held_out_rows]) > 0.95


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, sample_dir, tmp_path, query
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    for row in labels:
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0:
            row.update(quality=1 - row["quality"], toxic=1 - row["toxic"])
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    docs = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(docs.sort_by("text"), tmp_path / "documents.parquet")
    modified, original = (
        index_by_key(query(spark, d), "doc_id") for d in (str(tmp_path), sample_dir)
    )
    assert modified == original


def test_examples_respect_limit_and_exclude_invalid_or_conflicting_labels(spark):
    docs = with_colliding_columns(documents(spark, make_edge_case_rows(100)))
    label_rows = [
        (1, 0),
        (2, 0),
        (3, 2),
        (4, 0),
        (4, 1),
        (5, 1),
        (5, 1),
        (6, 1),
        (7, None),
        (99, 1),
    ]
    labels = spark.createDataFrame([*label_rows, (None, 1)], "doc_id long, mark int")
    examples = index_by_key(
        sample_labelled_examples(docs, labels, "mark", 100), "doc_id"
    )
    assert {key: row["label"] for key, row in examples.items()} == {1: 0, 5: 1, 6: 1}
    assert sample_labelled_examples(docs, labels, "mark", 1).count() == 1


def test_handles_edge_case_rows(spark):
    docs = with_colliding_columns(documents(spark, make_edge_case_rows()))
    labels = create_df_from_columns(
        spark, doc_id=[1, 3, 4, 5, 6], quality=[0, 0, 1, 1, 1]
    )
    model = fit_quality(docs, labels)
    rows = collect_rows(score_quality(docs, model))
    assert len(rows) == docs.count() and all(0 <= row["score"] <= 1 for row in rows)
    (empty_score,) = {row["score"] for row in rows if not row["text"]}
    (duplicate_score,) = {row["score"] for row in rows if row["doc_id"] == 5}
    assert empty_score < 0.3 < duplicate_score
    assert_columns_preserved(rows, "score")

    filtered_rows = collect_rows(filter_by_quality(docs, model, duplicate_score))
    assert len(filtered_rows) == sum(row["score"] >= duplicate_score for row in rows)
    assert_columns_preserved(filtered_rows)


def test_score_is_one_half_without_training_examples(spark):
    docs = documents(spark, [(1, "text")])
    labels = create_df_from_columns(spark, doc_id=[2], quality=[1])
    model = fit_quality(docs.limit(0), labels, metadata=["source"])
    assert [row["score"] for row in collect_rows(score_quality(docs, model))] == [0.5]
    assert collect_rows(score_quality(docs.limit(0), model)) == []
