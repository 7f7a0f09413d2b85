"""Toxicity scoring by k-nearest-neighbour search over labelled examples.

Texts are converted to TF-IDF vectors, and a block-max index finds each text's nearest examples by
exact cosine similarity. The neighbours cast similarity-weighted votes, and Platt scaling converts
the vote to a probability. The nearest examples are returned as evidence.

Every word in the examples is a term, and every text is searched. However, abuse is usually a few
words in a long text, so with plain TF-IDF the neighbours would only share a topic. Most of the
weight therefore goes to discriminative terms, which are associated with the toxic label. These are
words or stems, so an insult also matches inflections not seen in the examples. All remaining words
are general word features (`wording`). Each has its own term and also counts towards a shared
catch-all term (`other`), which keeps a text with one incidental match close to the clean examples.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log,
    pmod,
)

from oddsmill.llm.batches import iter_slices, text_udf
from oddsmill.llm.block_max import BlockMaxIndex, SparseVector
from oddsmill.llm.documents import with_struct_fields, text_or_empty
from oddsmill.llm.labelled import NUM_FOLDS, sample_labelled_examples
from oddsmill.llm.postings import InvertedIndex
from oddsmill.llm.words import find_sorted, hash_stems, hash_words
from oddsmill.sources.scratch import ScratchSpace

STEM_LENGTHS = (4, 5, 6, 7, 8)
# A term is discriminative if its G-test against the label is significant at the 0.01% level and
# it is more than MIN_LIFT times as frequent in toxic examples as in clean ones.
MIN_G_STATISTIC = 15.14
MIN_LIFT = 8
# Term frequency is capped at this count so that benign padding cannot dilute abusive terms.
SATURATION = 150
# L2 norm of a vector's general word features, as a fraction of the catch-all term's weight.
WORD_FEATURE_WEIGHT = 0.5
# Pseudo-count of average-weight "clean" votes, so that a few neighbours alone cannot flag a text.
VOTE_SMOOTHING = 1.0
# Prior intercept and slope: the probability ranges from 5% with no toxic votes to 95% if unanimous.
CALIBRATION_PRIOR = np.array([-3.0, 6.0])
PRIOR_STRENGTH = 0.1
NUM_EVIDENCE_EXAMPLES = 3

RESULT_SCHEMA = (
    "score double, evidence array<struct<example: long, label: int, cosine: double>>"
)


class Vocabulary:
    """Term ids: discriminative `hashes` in input order, the catch-all `other`, then all `words`."""

    def __init__(self, hashes: np.ndarray, words: np.ndarray):
        self.other = len(hashes)
        self.size = self.other + 1 + len(words)
        self.words = np.sort(words)
        self.numbers = hashes.argsort()
        self.hashes = hashes[self.numbers]
        # Prefilter on the low 16 bits of the hash, which rejects most words without a search.
        self.may_hold = np.zeros(1 << 16, bool)
        self.may_hold[hashes.astype(np.uint16)] = True

    def count(self, texts: Sequence[str]) -> list[SparseVector]:
        """Return the term ids and term counts of each text.

        A word maps to its most discriminative term. If it has none, it counts towards both `other`
        and its own term.
        """
        return [
            self._count(stem_hashes) for stem_hashes in hash_stems(texts, STEM_LENGTHS)
        ]

    def _count(self, stem_hashes: np.ndarray) -> SparseVector:
        terms = self._terms(stem_hashes)
        words, counts = np.unique(
            stem_hashes[0, terms == self.other], return_counts=True
        )
        indices = find_sorted(self.words, words)
        word_features = (
            indices + self.other + 1,
            counts[words.searchsorted(self.words[indices])],
        )
        return tuple(
            np.concatenate(pair, dtype=np.int32)
            for pair in zip(_unique_counts(terms), word_features)
        )

    def _terms(self, stem_hashes: np.ndarray) -> np.ndarray:
        stem_idx, word_idx = self.may_hold.take(stem_hashes.astype(np.uint16)).nonzero()
        indices = (
            self.hashes.searchsorted(stem_hashes[stem_idx, word_idx], side="right") - 1
        )
        is_known = self.hashes[indices] == stem_hashes[stem_idx, word_idx]
        terms = np.full(stem_hashes.shape[1], self.other)
        np.minimum.at(terms, word_idx[is_known], self.numbers[indices[is_known]])
        return terms


class TextVector(NamedTuple):
    """A unit vector in two parts: term ids up to and including `other`, then the word features."""

    leading: SparseVector
    wording: SparseVector


class ToxicityModel(NamedTuple):
    """A fitted model: vocabulary, IDF weights, indexed examples and calibration coefficients."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    wordings: InvertedIndex
    ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: np.ndarray

    def search(
        self, vectors: Sequence[TextVector], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and cosines of each vector's `k` nearest examples, using all terms."""
        word_scores = self.wordings.products([vector.wording for vector in vectors])
        return (
            self.index.nearest(v.leading, k, scores)
            for v, scores in zip(vectors, word_scores)
        )

    def vote(self, nearest: np.ndarray, cosines: np.ndarray) -> float:
        """Return the smoothed, similarity-weighted fraction of neighbours labelled toxic."""
        if not len(nearest):
            return 0.0
        toxic_fraction = cosines[self.labels[nearest] == 1].sum() / cosines.sum()
        return toxic_fraction * len(nearest) / (len(nearest) + VOTE_SMOOTHING)

    def findings(self, texts: Sequence[str]) -> list[tuple]:
        """Return the score and nearest examples of each text."""
        other_id = self.vocabulary.other
        vectors = [
            _tf_idf(*term_counts, self.idf, other_id)
            for term_counts in self.vocabulary.count(texts)
        ]
        results = []
        for nearest, cosines in self.search(vectors, self.neighbours):
            score = _sigmoid(
                self.curve[0] + self.curve[1] * self.vote(nearest, cosines)
            )
            evidence = nearest[:NUM_EVIDENCE_EXAMPLES]
            columns = (
                self.ids[evidence].tolist(),
                self.labels[evidence].tolist(),
                cosines.tolist(),
            )
            results.append((float(score), list(zip(*columns))))
        return results


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    neighbours: int = 9,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` of the `docs` that are labelled 0 or 1 in `labels`.

    See `sample_labelled_examples` for how they are sampled. Four fifths are used to select the
    discriminative terms. The remaining fifth calibrates the votes by leave-one-out search. Document
    frequencies are computed over all `docs`. With no examples, every text scores 5%.
    """
    is_calibration = pmod("lot", lit(NUM_FOLDS)) == 0
    with ScratchSpace(docs.sparkSession) as scratch:
        examples, class_counts = scratch.stage_measured(
            sample_labelled_examples(docs, labels, label, max_examples),
            toxic=count_if(~is_calibration & (col("label") == 1)),
            clean=count_if(~is_calibration & (col("label") == 0)),
        )
        selected_terms = _select_discriminative_terms(
            examples.filter(~is_calibration), **class_counts
        )
        vocabulary = Vocabulary(selected_terms, _collect_word_hashes(examples))
        count_terms = text_udf(vocabulary.count, "terms array<int>, counts array<int>")
        vectors = examples.select(
            "doc_id", "label", "lot", count_terms("text").alias("vector")
        )
        table = vectors.select("doc_id", "label", "lot", "vector.*").toArrow()
    idf = _compute_idf(docs, count_terms(text_or_empty())["terms"], vocabulary.size)

    ids, targets, sample_keys = (
        table[name].to_numpy() for name in ("doc_id", "label", "lot")
    )
    vectors = [
        _tf_idf(
            terms.values.to_numpy(), counts.values.to_numpy(), idf, vocabulary.other
        )
        for terms, counts in zip(table["terms"], table["counts"])
    ]
    # Cluster examples by discriminative terms, which keeps the upper bounds of other blocks low.
    order = sorted(
        range(len(vectors)),
        key=lambda i: (vectors[i].leading[0].tolist(), sample_keys[i]),
    )
    vectors = [vectors[i] for i in order]
    index = BlockMaxIndex([vector.leading for vector in vectors], vocabulary.other + 1)
    word_index = InvertedIndex([vector.wording for vector in vectors], vocabulary.size)
    model = ToxicityModel(
        vocabulary,
        idf,
        index,
        word_index,
        ids[order],
        targets[order],
        neighbours,
        CALIBRATION_PRIOR,
    )

    calibration_idx = np.flatnonzero(sample_keys[order] % NUM_FOLDS == 0)
    votes = []
    results = model.search([vectors[i] for i in calibration_idx], neighbours + 1)
    for i, (nearest, cosines) in zip(calibration_idx, results):
        non_self_idx = np.flatnonzero(nearest != i)[:neighbours]
        votes.append(model.vote(nearest[non_self_idx], cosines[non_self_idx]))
    return model._replace(
        curve=_fit_platt_scaling(np.array(votes), model.labels[calibration_idx])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability of label 1, and `evidence`, the three nearest examples.

    The score depends only on the text, so identical texts and duplicate rows score the same. A text
    with no words, including a null or empty one, gets no evidence and the zero-vote score. Ties
    between neighbours are broken by index order. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = text_udf(
        lambda texts: broadcast_model.value.findings(texts), RESULT_SCHEMA
    )
    return with_struct_fields(docs, score_udf(text_or_empty()))


def _collect_word_hashes(examples: DataFrame) -> np.ndarray:
    """Collect the distinct word hashes in the examples. No other word can add to a cosine."""

    def distinct_words(texts: Sequence[str]) -> list[np.ndarray]:
        return [
            _unique_counts(hashes)[0].view(np.int64) for hashes in hash_words(texts)
        ]

    words = examples.select(explode(text_udf(distinct_words, "array<long>")("text")))
    return words.distinct().toArrow()[0].to_numpy().view(np.uint64)


def _select_discriminative_terms(
    examples: DataFrame, toxic: int, clean: int
) -> np.ndarray:
    """Return the word and stem hashes associated with the toxic label, most significant first."""

    def count_words(batches):
        for batch in batches:
            for texts, labels in iter_slices(batch["text"], batch["label"]):
                doc_terms = [
                    _unique_counts(hashes.ravel())[0]
                    for hashes in hash_stems(texts, STEM_LENGTHS)
                ]
                words, inverse = np.unique(
                    np.concatenate(doc_terms), return_inverse=True
                )
                is_toxic = np.repeat(labels, [len(hashes) for hashes in doc_terms])
                counts = [
                    np.bincount(inverse, mask).astype(int)
                    for mask in (is_toxic, 1 - is_toxic)
                ]
                yield pa.record_batch(
                    [words.view(np.int64), *counts], ["word", "toxic", "clean"]
                )

    partial_counts = examples.select("text", "label").mapInArrow(
        count_words, "word long, toxic long, clean long"
    )
    toxic_freq = F.sum("toxic")
    clean_freq = F.sum("clean")

    def entropy(a: Column, b: Column) -> Column:
        """Return the entropy of a split into counts `a` and `b`, multiplied by their sum."""
        total, *parts = (n * log(greatest(n, lit(1))) for n in (a + b, a, b))
        return total - sum(parts)

    conditional_entropy = entropy(toxic_freq, clean_freq) + entropy(
        toxic - toxic_freq, clean - clean_freq
    )
    term_stats = partial_counts.groupBy("word").agg(
        (2 * (entropy(lit(toxic), lit(clean)) - conditional_entropy)).alias("g"),
        (toxic_freq * clean > MIN_LIFT * clean_freq * toxic).alias("is_lifted"),
    )
    selected_terms = term_stats.filter(col("is_lifted") & (col("g") >= MIN_G_STATISTIC))
    ranked = selected_terms.toArrow().sort_by(
        [("g", "descending"), ("word", "ascending")]
    )
    return ranked["word"].to_numpy().view(np.uint64)


def _compute_idf(docs: DataFrame, terms: Column, vocab_size: int) -> np.ndarray:
    """Compute smoothed IDF per term. A sentinel term in every document gives the document count."""
    doc_terms = docs.select(explode(array_append(terms, vocab_size)).alias("term"))
    doc_freqs = np.zeros(vocab_size + 1)
    term_counts = doc_terms.groupBy("term").count().toArrow()
    doc_freqs[term_counts["term"].to_numpy()] = term_counts["count"].to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True) if len(values) else (values, values)


def _tf_idf(
    terms: np.ndarray, counts: np.ndarray, idf: np.ndarray, other_id: int
) -> TextVector:
    weights = (1 + np.log(np.minimum(counts, SATURATION))) * idf[terms]
    split = terms.searchsorted(other_id, side="right")
    if split < len(terms):
        weights[split:] *= (
            WORD_FEATURE_WEIGHT * weights[split - 1] / np.linalg.norm(weights[split:])
        )
    weights /= np.linalg.norm(weights)
    leading_weights = weights[:split].copy()
    word_weights = weights[split:].astype(np.float32)
    return TextVector((terms[:split], leading_weights), (terms[split:], word_weights))


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the intercept and slope of a logistic regression, regularised towards the prior.

    Updates use an upper bound on the Hessian of the loss, so they never overshoot.
    """
    features = np.column_stack([np.ones(len(votes)), votes])
    inv_hessian = np.linalg.inv(features.T @ features / 4 + PRIOR_STRENGTH * np.eye(2))
    coefs = CALIBRATION_PRIOR
    for _ in range(2_000):
        errors = _sigmoid(features @ coefs) - labels
        coefs = coefs - inv_hessian @ (
            features.T @ errors + PRIOR_STRENGTH * (coefs - CALIBRATION_PRIOR)
        )
    return coefs


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(value / 2)) / 2
