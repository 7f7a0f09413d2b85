"""Exhaustive dot-product scoring, for terms too evenly distributed to allow pruning.

The most frequent terms account for most postings, so they are stored in a dense matrix and scored
against batches of queries. The remaining terms use an inverted index. No terms are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from oddsmill.llm.block_max import SparseVector

MAX_MATRIX_TERMS = 256
QUERY_BATCH_SIZE = 128
# Each vector is quantised to integer weights with approximately this L2 norm. Their products sum
# exactly in float32, so a query's scores do not depend on the other queries in its batch.
QUANTIZED_NORM = 4_000


class InvertedIndex:
    """Inverted index of sparse vectors over a vocabulary of `vocab_size` terms."""

    def __init__(self, vectors: Sequence[SparseVector], vocab_size: int):
        doc_freqs = np.zeros(vocab_size, np.int64)
        for terms, _ in vectors:
            doc_freqs[terms] += 1
        common_terms = np.argsort(-doc_freqs, kind="stable")[:MAX_MATRIX_TERMS]
        doc_freqs[common_terms] = 0
        self.rows = np.full(vocab_size, -1, np.int16)
        self.rows[common_terms] = np.arange(len(common_terms))
        self.matrix = np.zeros((len(common_terms), len(vectors)), np.float32)
        self.starts = np.append(0, doc_freqs.cumsum())
        self.numbers = np.empty(self.starts[-1], np.min_scalar_type(len(vectors)))
        self.weights = np.empty(self.starts[-1], np.uint16)
        self.units = np.zeros(len(vectors))

        write_pos = self.starts.copy()
        for vector_idx, (terms, weights) in enumerate(vectors):
            weights, self.units[vector_idx] = _quantize_weights(weights)
            terms, weights = self._set_common(
                self.matrix[:, vector_idx], terms, weights
            )
            self.numbers[write_pos[terms]], self.weights[write_pos[terms]] = (
                vector_idx,
                weights,
            )
            write_pos[terms] += 1

    def products(self, queries: Sequence[SparseVector]) -> Iterator[np.ndarray]:
        """Yield each query's dot products with all indexed vectors."""
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries[start : start + QUERY_BATCH_SIZE]
            dense = np.zeros((len(batch), len(self.matrix)), np.float32)
            sparse = []
            for row, (terms, weights) in zip(dense, batch):
                weights, scale = _quantize_weights(weights)
                sparse.append((*self._set_common(row, terms, weights), scale))
            for scores, (terms, weights, scale) in zip(dense @ self.matrix, sparse):
                if len(terms):
                    self._add_postings(scores, terms, weights)
                yield scores.astype(float) * self.units * scale

    def _set_common(
        self, dense: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> SparseVector:
        """Write the common terms' weights into `dense` and return the remaining sparse vector."""
        rows = self.rows[terms]
        is_common = rows >= 0
        dense[rows[is_common]] = weights[is_common]
        return terms[~is_common], weights[~is_common]

    def _add_postings(
        self, scores: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> None:
        starts = self.starts[terms]
        ends = self.starts[terms + 1]
        posting_slices = list(map(slice, starts.tolist(), ends.tolist()))
        products = np.concatenate([self.weights[s] for s in posting_slices]).astype(
            np.float32
        )
        products *= weights.repeat(ends - starts)
        np.add.at(
            scores, np.concatenate([self.numbers[s] for s in posting_slices]), products
        )


def _quantize_weights(weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Return integer weights of at least 1 and the scale factor that restores the original norm."""
    if not len(weights):
        return weights, 0.0
    weights = weights.astype(float)
    norm = np.linalg.norm(weights)
    quantized = np.maximum(np.rint(weights * (QUANTIZED_NORM / norm)), 1)
    return quantized.astype(np.float32), norm / np.linalg.norm(quantized)
