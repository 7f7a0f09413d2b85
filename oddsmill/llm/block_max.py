"""Exact top-k cosine search over a block-max inverted index (Ding and Suel, 2011).

The indexed vectors are split into blocks, and each term's posting list stores its maximum weight
per block. This gives an upper bound on the score of any vector in a block, so blocks are searched
in descending order of their bound until none of the remaining ones can reach the top k.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# A vector's sorted, distinct term ids and their positive weights.
SparseVector = tuple[np.ndarray, np.ndarray]

INITIAL_BLOCKS = 4


class BlockMaxIndex:
    """Postings grouped by term and block. Similar vectors should be adjacent in the input."""

    def __init__(
        self, vectors: Sequence[SparseVector], num_terms: int, block_size: int = 64
    ):
        self.block_size = block_size
        self.blocks = len(vectors) // block_size + 1
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(terms) for terms, _ in vectors]
        )
        term_ids = np.concatenate(
            [np.empty(0, np.int64), *(terms for terms, _ in vectors)]
        )
        order = term_ids.argsort(kind="stable")
        self.numbers = vector_ids[order]
        self.weights = np.concatenate(
            [np.empty(0), *(weights for _, weights in vectors)]
        )[order]

        # A run is the part of one term's posting list that falls within one block.
        run_keys, starts = np.unique(
            term_ids[order] * self.blocks + self.numbers // block_size,
            return_index=True,
        )
        self.run_starts = np.append(starts, len(order))
        self.run_blocks = run_keys % self.blocks
        self.run_maxima = np.maximum.reduceat(self.weights, starts)
        self.term_starts = run_keys.searchsorted(np.arange(num_terms + 1) * self.blocks)

    def nearest(
        self, query: SparseVector, k: int, partial_scores: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and dot products of the top `k` vectors that share a term with the query.

        `partial_scores` holds each vector's dot product with the query over terms indexed
        elsewhere. Ties are broken in favor of the lower id.
        """
        scores = np.zeros(self.blocks * self.block_size)
        if partial_scores is not None:
            scores[: len(partial_scores)] = partial_scores
        terms, weights = query
        runs, parent_indices = _spans(self.term_starts, terms)
        block_ids = self.run_blocks[runs]
        weights = weights[parent_indices]
        upper_bounds = np.maximum.reduceat(
            scores, np.arange(self.blocks) * self.block_size
        )
        upper_bounds += np.bincount(
            block_ids, weights * self.run_maxima[runs], self.blocks
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = max(INITIAL_BLOCKS, k)
        while len(pending_blocks):
            block_mask = np.zeros(self.blocks, bool)
            block_mask[pending_blocks[:batch_size]] = True
            run_mask = block_mask[block_ids]
            postings, parent_indices = _spans(self.run_starts, runs[run_mask])
            contributions = weights[run_mask][parent_indices] * self.weights[postings]
            batch_ids = (
                pending_blocks[:batch_size, None] * self.block_size
                + np.arange(self.block_size)
            ).ravel()
            np.add.at(scores, self.numbers[postings], contributions)
            batch_scores = scores[batch_ids]

            is_candidate = (
                batch_scores >= top_scores[-1]
                if len(top_ids) == k
                else batch_scores > 0
            )
            top_ids = np.append(top_ids, batch_ids[is_candidate])
            top_scores = np.append(top_scores, batch_scores[is_candidate])
            top_indices = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_indices]
            top_scores = top_scores[top_indices]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = batch_size * 4
            if len(top_ids) == k:
                can_win_tie = (upper_bounds[pending_blocks] == top_scores[-1]) & (
                    pending_blocks * self.block_size < top_ids[-1]
                )
                pending_blocks = pending_blocks[
                    (upper_bounds[pending_blocks] > top_scores[-1]) | can_win_tie
                ]
        return top_ids, top_scores


def _spans(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all offsets in each `[starts[row], starts[row + 1])` and their indices into `rows`."""
    lengths = starts[rows + 1] - starts[rows]
    parent_indices = np.repeat(np.arange(len(rows)), lengths)
    return (
        np.arange(len(parent_indices))
        + (starts[rows + 1] - lengths.cumsum())[parent_indices],
        parent_indices,
    )
