"""A quality classifier: a factorisation machine over word, text statistic and metadata features.

Feature interactions let it learn, for example, that a high symbol ratio indicates low quality
alongside some words but is harmless alongside others, at the computational cost of a linear model.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log, log1p
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from oddsmill.llm.batches import text_udf
from oddsmill.llm.documents import with_struct_fields, text_or_empty
from oddsmill.llm.factorisation import FactorisationMachine, SparseFeatures
from oddsmill.llm.labelled import sample_labelled_examples
from oddsmill.llm.words import to_code_points, hash_shingles, hash_words

WORD_BUCKETS, METADATA_BUCKETS = 1 << 14, 1 << 10
# Text statistics are standardised against the training examples and clipped to this z-score.
MAX_Z_SCORE = 5.0
MIN_STDDEV = 0.02
SENTENCE_TERMINATORS = tuple('.!?"”。！？')
FEATURES_SCHEMA = "structure array<double>, numbers array<int>, values array<float>"


class TextStats(NamedTuple):
    """Language-independent statistics of a text."""

    log_words: float
    letters: float
    capitals: float
    digits: float
    symbols: float
    log_word_length: float
    word_variety: float
    commonest_word: float
    doubled_words: float
    repeated_trigrams: float
    log_line_words: float
    repeated_lines: float
    finished_lines: float


class QualityModel(NamedTuple):
    """A fitted factorisation machine, each statistic's mean and stddev, and the metadata columns."""

    machine: FactorisationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: Sequence[Column | str]


def length_bucket() -> Column:
    """Return the log2 bucket of the text's byte length, a metadata feature any corpus can use."""
    return floor(log2(octet_length(text_or_empty()) + 1))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[Column | str] = (),
    max_examples: int = 10_000,
    rank: int = 8,
) -> QualityModel:
    """Fit a quality model on at most `max_examples` of the `docs` labelled 0 or 1 in `labels`.

    See `sample_labelled_examples` for how they are sampled. Only their features, not their texts,
    are collected to the driver. `metadata` lists categorical columns of `docs`; null is its own
    category. With no training examples, every text scores 0.5.
    """
    examples = sample_labelled_examples(
        docs, labels, label, max_examples, _metadata_feature_ids(metadata).alias("tags")
    )
    features_udf = text_udf(_extract_features, FEATURES_SCHEMA)
    features_df = examples.select(
        "lot", "label", features_udf("text", "tags").alias("features")
    )
    table = features_df.select("lot", "label", "features.*").toArrow().sort_by("lot")

    text_stats, indices, values = (column.to_numpy() for column in table.columns[2:])
    stats_matrix = (
        np.stack(text_stats) if len(table) else np.zeros((1, len(TextStats._fields)))
    )
    mean = stats_matrix.mean(axis=0)
    stddev = np.maximum(stats_matrix.std(axis=0), MIN_STDDEV)
    features = [
        _assemble_features(*row, mean, stddev)
        for row in zip(text_stats, indices, values)
    ]
    num_features = WORD_BUCKETS + METADATA_BUCKETS + len(mean)
    fm = FactorisationMachine.fit(
        features, table["label"].to_pylist(), num_features, rank
    )
    return QualityModel(fm, mean, stddev, metadata)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the predicted probability of label 1.

    Rows with the same text and metadata get the same score. Null and empty texts are scored as
    having no words. No shuffle is required.
    """
    return with_struct_fields(docs, struct(_score(model).alias("score")))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose quality score is at least `threshold`."""
    return docs.filter(_score(model) >= threshold)


def _score(model: QualityModel) -> Column:
    fm, mean, stddev, metadata = model

    def score_batch(texts: Sequence[str], tags: Sequence[list[int]]) -> list[float]:
        feature_rows = _extract_features(texts, tags)
        return [
            fm.probability(_assemble_features(*row, mean, stddev))
            for row in feature_rows
        ]

    return text_udf(score_batch, "double")(
        text_or_empty(), _metadata_feature_ids(metadata)
    )


def _metadata_feature_ids(metadata: Sequence[Column | str]) -> Column:
    """Hash each metadata value to a feature index."""
    hashes = (
        xxhash64(lit(position), column) for position, column in enumerate(metadata)
    )
    indices = (pmod(value, lit(METADATA_BUCKETS)) + WORD_BUCKETS for value in hashes)
    return array_distinct(array(*indices).cast("array<int>"))


def _extract_features(texts: Sequence[str], tags: Sequence[list[int]]) -> list[tuple]:
    """Return each text's statistics and the indices and values of its hashed words and tags."""
    code_arrays = [to_code_points(text) for text in texts]
    alphabet = np.arange(
        max(codes.max(initial=0) for codes in code_arrays) + 1, dtype=np.uint32
    ).view("U1")
    predicates = (np.char.isupper, np.char.isalpha, np.char.isdigit, np.char.isspace)
    char_classes = np.select(
        [predicate(alphabet) for predicate in predicates],
        range(len(predicates)),
        len(predicates),
    )

    feature_rows = []
    for text, codes, word_hashes, tag_ids in zip(
        texts, code_arrays, hash_words(texts), tags
    ):
        buckets, counts = np.unique(
            word_hashes % np.uint64(WORD_BUCKETS), return_counts=True
        )
        weights = 1 + np.log(counts)
        indices = np.append(buckets.astype(np.int32), tag_ids).astype(np.int32)
        values = np.append(weights / np.linalg.norm(weights), np.ones(len(tag_ids)))
        char_counts = np.bincount(
            char_classes.take(codes), minlength=len(predicates) + 1
        ).tolist()
        feature_rows.append(
            (
                _compute_text_stats(text, char_counts, word_hashes),
                indices,
                values.astype(np.float32),
            )
        )
    return feature_rows


def _compute_text_stats(
    text: str, char_counts: list[int], word_hashes: np.ndarray
) -> TextStats:
    capitals, other_letters, digits, _, symbols = char_counts
    letters = capitals + other_letters
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    word_counts = np.unique(word_hashes, return_counts=True)[1]
    trigrams = np.sort(hash_shingles(word_hashes, 3))

    def safe_divide(numerator: float, denominator: int) -> float:
        return numerator / denominator if denominator else 0.0

    def adjacent_duplicate_ratio(values: np.ndarray) -> float:
        return safe_divide(np.count_nonzero(values[1:] == values[:-1]), len(values))

    return TextStats(
        log_words=log1p(len(word_hashes)),
        letters=safe_divide(letters, len(text)),
        capitals=safe_divide(capitals, letters),
        digits=safe_divide(digits, len(text)),
        symbols=safe_divide(symbols, len(text)),
        log_word_length=log1p(safe_divide(letters + digits, len(word_hashes))),
        word_variety=log(len(word_counts) + 1) / log(len(word_hashes) + 2),
        commonest_word=safe_divide(word_counts.max(initial=0), len(word_hashes)),
        doubled_words=adjacent_duplicate_ratio(word_hashes),
        repeated_trigrams=adjacent_duplicate_ratio(trigrams),
        log_line_words=log1p(safe_divide(len(word_hashes), len(lines))),
        repeated_lines=safe_divide(len(lines) - len(set(lines)), len(lines)),
        finished_lines=safe_divide(
            sum(line.endswith(SENTENCE_TERMINATORS) for line in lines), len(lines)
        ),
    )


def _assemble_features(
    text_stats: Sequence[float],
    indices: np.ndarray,
    values: np.ndarray,
    mean: np.ndarray,
    stddev: np.ndarray,
) -> SparseFeatures:
    """Concatenate the hashed features and the standardised text statistics."""
    z_scores = ((text_stats - mean) / stddev).clip(-MAX_Z_SCORE, MAX_Z_SCORE)
    stat_indices = np.arange(len(mean)) + WORD_BUCKETS + METADATA_BUCKETS
    return np.concatenate([indices, stat_indices]), np.concatenate(
        [values, z_scores], dtype=np.float32
    )
