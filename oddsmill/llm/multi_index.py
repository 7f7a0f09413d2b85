"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Vectors are split into two halves, each with its own codebook, and each pair of codewords defines a
cell. With k codewords per half, this gives k * k cells for only 2 * k distance computations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KMEANS_ITERATIONS = 10
CALIBRATION_PAIRS = 20_000
BATCH_ROWS = 1_000


class MultiIndex(NamedTuple):
    """Two codebooks and a probe margin, `reach`, in squared distance beyond the nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float

    @property
    def width(self) -> int:
        """The number of dimensions covered by the codebooks."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from each half of the vectors to that half's codewords."""
        halves = np.hsplit(vectors, [self.codebooks[0].shape[1]])
        return [
            _squared_distances(half, book) for half, book in zip(halves, self.codebooks)
        ]

    def nearest_cells(self, vectors: np.ndarray) -> list[list[int]]:
        """Return the cells within the probe margin of each vector, nearest first.

        This is the multi-sequence algorithm, vectorised over all inputs. With both codebooks sorted
        by distance, the visited cells form a staircase, and the next cell lies on its frontier.
        """
        distances = self.distances(vectors)
        order = [np.argsort(half, axis=1, kind="stable") for half in distances]
        left, right = (
            np.take_along_axis(*pair, axis=1) for pair in zip(distances, order)
        )
        max_distance = left[:, 0] + right[:, 0] + self.reach
        n_cols = right.shape[1]
        right = np.pad(right, [(0, 0), (0, 1)], constant_values=np.inf)

        cells: list[list[int]] = [[] for _ in vectors]
        cursors = np.zeros(left.shape, np.intp)
        active, depth = np.arange(len(vectors)), 1
        while len(active):
            frontier = (
                left[active, :depth] + right[active[:, None], cursors[active, :depth]]
            )
            in_range = frontier.min(axis=1) <= max_distance[active]
            active = active[in_range]
            best = frontier.argmin(axis=1)[in_range]
            next_cells = (
                order[0][active, best] * n_cols
                + order[1][active, cursors[active, best]]
            )
            for row, cell in zip(active.tolist(), next_cells.tolist()):
                cells[row].append(cell)
            cursors[active, best] += 1
            depth += 1
        return cells


def fit_index(
    sample: np.ndarray, n_codewords: int, threshold: float, target_recall: float
) -> MultiIndex:
    """Train the codebooks and calibrate the probe margin to `target_recall` on the hardest pairs.

    The hardest pairs have a cosine similarity of exactly `threshold`. The sample may contain none,
    so they are synthesised by rotating sampled vectors by that angle, in directions along which
    the sample varies.
    """
    rng = np.random.default_rng(0)
    max_sq_distance = 2 - 2 * threshold
    left, right = (
        _fit_codebook(half, n_codewords, max_sq_distance / 2, rng)
        for half in np.hsplit(sample, [sample.shape[1] // 2])
    )
    index = MultiIndex((left, right), 0.0)

    required_margins = []
    for _ in range(CALIBRATION_PAIRS // BATCH_ROWS):
        anchor, u, v = sample[rng.integers(len(sample), size=(3, BATCH_ROWS))]
        tangent = u - v + 1e-6 * rng.standard_normal(anchor.shape)
        tangent = _l2_normalize(
            tangent - anchor * (tangent * anchor).sum(axis=1, keepdims=True)
        )
        rotated = threshold * anchor + np.sqrt(1 - threshold**2) * tangent
        required_margins.append(
            sum(
                dists[np.arange(len(dists)), rotated_dists.argmin(axis=1)]
                - dists.min(axis=1)
                for dists, rotated_dists in zip(
                    index.distances(anchor), index.distances(rotated)
                )
            )
        )
    return index._replace(reach=float(np.quantile(required_margins, target_recall)))


def to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalise finite, non-zero vectors, then truncate or zero-pad them to `dim` dimensions."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    lengths = pc.list_value_length(vectors).to_numpy()
    starts = np.cumsum(lengths) - lengths
    rows = np.repeat(np.arange(len(lengths)), lengths)
    # Scale by the largest absolute value first so that the squares cannot overflow or underflow.
    values /= np.maximum.reduceat(np.abs(values), starts)[rows]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[rows]
    if (lengths == dim).all():
        return values.reshape(-1, dim)
    cols = np.arange(len(values)) - starts[rows]
    in_bounds = cols < dim
    matrix = np.zeros((len(lengths), dim))
    matrix[rows[in_bounds], cols[in_bounds]] = values[in_bounds]
    return matrix


def _fit_codebook(
    points: np.ndarray,
    n_codewords: int,
    min_sq_distance: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run k-means, then drop codewords within `min_sq_distance` of an earlier one.

    Cells narrower than the match distance would only make near-duplicates probe each other's cells.
    """
    codewords = points[rng.permutation(len(points))[:n_codewords]]
    batches = np.array_split(points, -(-len(points) // BATCH_ROWS))
    for _ in range(KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [_squared_distances(b, codewords).argmin(axis=1) for b in batches]
        )
        sums = np.zeros_like(codewords)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(codewords))
        codewords = sums[counts > 0] / counts[counts > 0, None]
    too_close = np.tril(
        _squared_distances(codewords, codewords) <= min_sq_distance, k=-1
    )
    return codewords[~too_close.any(axis=1)]


def _squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] - 2 * x @ y.T + (y**2).sum(axis=1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
