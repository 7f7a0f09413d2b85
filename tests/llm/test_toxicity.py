"""Test block-max search against dense dot products, and toxicity scores on held-out documents."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from oddsmill.llm import block_max
from oddsmill.llm.block_max import BlockMaxIndex
from oddsmill.llm.postings import InvertedIndex
from oddsmill.llm.queries import toxicity_scores
from oddsmill.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import index_by_key, collect_rows, create_df_from_columns

# Synthetic insults used as test data.
INSULTS = "grumpkin snarfer blortish wazzock drivelwit".split()


def to_sparse(vector):
    return np.flatnonzero(vector), vector[vector > 0]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return [
        (n, " ".join([generate_text(rng), *rng.sample(INSULTS, 2 * (n % 6 == 0))]))
        for n in range(900)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    ids = list(range(600))
    labels = create_df_from_columns(
        spark, doc_id=ids, toxic=[int(n % 6 == 0) for n in ids]
    )
    return fit_toxicity(
        with_colliding_columns(documents(spark, corpus)), with_colliding_columns(labels)
    )


@pytest.mark.parametrize("k", [1, 7, 5_000])
def test_search_is_exact_with_ties_and_empty_vectors(k):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 4, (1_500, 40)) * (rng.random((1_500, 40)) < 0.06) / 4
    index = BlockMaxIndex([to_sparse(vector) for vector in dense], 41, block_size=16)
    for query in dense[:80]:
        products = dense @ query
        top_k = np.argsort(-products, kind="stable")[
            : min(k, np.count_nonzero(products))
        ]
        indices, scores = index.nearest(to_sparse(query), k)
        assert (indices.tolist(), scores.tolist()) == (
            top_k.tolist(),
            products[top_k].tolist(),
        )


@pytest.mark.parametrize("decay", [1, 0], ids=["falling", "tied"])
def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch, decay):
    index = BlockMaxIndex(
        [to_sparse(np.array([1 / n**decay])) for n in range(1, 10_000)], 1
    )
    original_spans, read_counts = block_max._spans, []

    def spy_spans(starts, rows):
        read_counts.append(len(original_spans(starts, rows)[0]))
        return original_spans(starts, rows)

    monkeypatch.setattr(block_max, "_spans", spy_spans)
    assert (
        index.nearest(to_sparse(np.ones(1)), 3)[0].tolist() == [0, 1, 2]
        and sum(read_counts) < 500
    )


def test_unlabelled_documents_are_scored_with_evidence(spark, corpus, model):
    rows = index_by_key(score_toxicity(documents(spark, corpus[600:]), model), "doc_id")
    assert all(
        (row["score"] >= 0.5) == (doc_id % 6 == 0) for doc_id, row in rows.items()
    )
    for doc_id, row in rows.items():
        if doc_id % 6 == 0:
            nearest = row["evidence"][0]
            assert (nearest["label"], nearest["cosine"]) == (
                1,
                pytest.approx(1, abs=0.4),
            )
            assert set(row["text"].split()[-2:]) & set(
                corpus[nearest["example"]][1].split()
            )


def test_text_without_discriminative_terms_matches_identical_example(corpus, model):
    clean_docs = [(doc_id, text) for doc_id, text in corpus[:60] if doc_id % 6]
    results = model.findings([text for _, text in clean_docs])
    assert [evidence[:1] for _, evidence in results] == [
        [(n, 0, pytest.approx(1))] for n, _ in clean_docs
    ]
    assert results == [model.findings([text])[0] for _, text in clean_docs]


def test_vocabulary_retains_all_discriminative_terms(spark):
    # A long list of synthetic insults.
    insults = " ".join(f"{i}x" for i in range(9_000))
    rng, ids = random.Random(4), list(range(60))
    docs = documents(
        spark, [(n, f"{generate_text(rng)} {insults * (n % 2)}") for n in ids]
    )
    model = fit_toxicity(
        docs, create_df_from_columns(spark, doc_id=ids, toxic=[n % 2 for n in ids])
    )
    [(terms, _)] = model.vocabulary.count([insults])
    assert np.count_nonzero(terms < model.vocabulary.other) == 9_000


def test_combined_block_max_and_inverted_index_search_matches_dense_products():
    rng = np.random.default_rng(5)
    dense = rng.random((700, 900)) * (rng.random((700, 900)) < 0.05)
    index = BlockMaxIndex(
        [to_sparse(vector[:20]) for vector in dense], 20, block_size=16
    )
    tail_vectors = [to_sparse(vector[20:]) for vector in dense]
    for query, partial_scores in zip(
        dense[:150], InvertedIndex(tail_vectors, 880).products(tail_vectors)
    ):
        assert partial_scores == pytest.approx(dense[:, 20:] @ query[20:], abs=0.005)
        products = dense[:, :20] @ query[:20] + partial_scores
        indices, scores = index.nearest(to_sparse(query[:20]), 9, partial_scores)
        assert indices.tolist() == np.argsort(-products)[:9].tolist()
        assert scores == pytest.approx(products[indices])


def test_detects_unseen_inflections(model):
    clean_text = generate_text(random.Random(2))
    (inflected_score, _), (clean_score, _) = model.findings(
        [f"{clean_text} grumpkinesses wazzocking", clean_text]
    )
    assert clean_score < 0.1 and inflected_score > 0.5


def test_padding_does_not_dilute_toxicity_score(model):
    padded_texts = [
        f"{generate_text(random.Random(3), n)} {' '.join(INSULTS[:2])}"
        for n in (200, 100_000)
    ]
    (short_score, _), (long_score, _) = model.findings(padded_texts)
    assert short_score == long_score > 0.5


def test_document_frequencies_include_unlabelled_documents(corpus, model):
    [((term,), _)] = model.vocabulary.count(INSULTS[:1])
    doc_frequency = sum(INSULTS[0] in text for _, text in corpus)
    assert model.idf[term] == pytest.approx(
        1 + math.log((1 + len(corpus)) / (1 + doc_frequency))
    )


def test_sample_scores_are_accurate_and_calibrated_on_held_out_rows(spark, sample_dir):
    rows = index_by_key(toxicity_scores(spark, sample_dir), "doc_id")
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, r in rows.items()
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out_rows = [
        rows[row["doc_id"]] | row for row in labels if rows[row["doc_id"]]["held_out"]
    ]
    assert np.mean([row["predicted"] == row["toxic"] for row in held_out_rows]) > 0.93
    assert abs(np.mean([row["score"] - row["toxic"] for row in held_out_rows])) < 0.06


def test_handles_edge_case_rows(spark, model):
    input_rows = make_edge_case_rows()
    input_rows.append((8, f"{input_rows[3][1]} {' '.join(INSULTS * 200)}"))
    rows = collect_rows(
        score_toxicity(with_colliding_columns(documents(spark, input_rows)), model)
    )
    assert len(rows) == len(input_rows) and [
        r["doc_id"] for r in rows if r["score"] >= 0.5
    ] == [8]
    assert all(
        0 < row["score"] < 0.1 and row["evidence"] == []
        for row in rows
        if not row["text"]
    )
    assert_columns_preserved(rows, "score", "evidence")


@pytest.mark.parametrize(
    "given", [[], make_edge_case_rows(1_000)], ids=["no documents", "odd rows"]
)
def test_score_is_constant_with_too_few_training_examples(spark, given):
    docs = documents(spark, given)
    labels = create_df_from_columns(
        spark, doc_id=[1, 4, 5, 6, None], toxic=[0, 0, None, 0, 1]
    )
    scores = {
        row["score"]
        for row in collect_rows(score_toxicity(docs, fit_toxicity(docs, labels)))
    }
    assert len(scores) == bool(given) and all(0 < score < 0.1 for score in scores)
