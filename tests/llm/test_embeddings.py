"""Test the inverted multi-index against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from oddsmill.llm import embeddings
from oddsmill.llm.embeddings import estimate_link_recall, find_near_duplicate_vectors
from oddsmill.llm.multi_index import fit_index
from oddsmill.sources.scratch import stage
from tests.llm.corpus import reference_components, with_colliding_columns
from tests.support import index_by_key, collect_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_vectors_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def planted():
    """Return synthetic vector rows and their ground-truth adjacency matrix.

    A third of the vectors form a dense cluster. The rest are pairs on either side of the
    similarity threshold, exact duplicates and isolated vectors.
    """
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1_100, 32)))
    cluster = base[0] + rng.normal(0, 0.023, (900, 32))
    perturbed = base[100:700] + rng.normal(0, 0.033, (600, 32))
    vectors = np.concatenate([base, cluster, 3 * perturbed, base[650:750]])
    labels = rng.choice(2, len(vectors), p=[0.9, 0.1])
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), adjacency


def test_links_and_components_match_brute_force(spark, planted, monkeypatch):
    monkeypatch.setattr(embeddings, "MAX_BLOCK_ROWS", 100)
    rows, adjacency = planted
    df = make_vectors_df(spark, rows)
    actual = index_by_key(
        find_near_duplicate_vectors(df, target_recall=1, cell_rows=8), "vec_id"
    )
    components = reference_components(range(len(rows)), zip(*adjacency.nonzero()))
    assert [tuple(actual[vec_id].values()) for vec_id in range(len(rows))] == [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in components.items()
    ]


def test_dense_cluster_spanning_cells_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    noise_scale = rng.choice([0.002, 0.02, 0.06], (700, 1), p=[0.6, 0.2, 0.2])
    vectors = np.eye(16)[0] + noise_scale * rng.normal(size=(700, 16))
    # The cell boundary bisects the cluster, and every vector in cell 0 also probes cell 1.
    probed_cells = when(col("embedding")[1] < 0, lit([0, 1])).otherwise(lit([1]))
    monkeypatch.setattr(embeddings, "_cells", lambda index: probed_cells)
    monkeypatch.setattr(embeddings, "MAX_BLOCK_ROWS", 50)
    vectors = np.concatenate([vectors, vectors[:40]])
    scales = np.tile([1.0, 1e300, 1e-300, 7.0], len(vectors) // 4)[:, None]
    rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate((vectors * scales).tolist())
    ]

    actual = index_by_key(
        find_near_duplicate_vectors(make_vectors_df(spark, rows)), "vec_id"
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98
    components = reference_components(range(len(rows)), zip(*adjacency.nonzero()))
    assert {
        key: (row["n_links"], row["component_id"]) for key, row in actual.items()
    } == {
        vec_id: (adjacency[vec_id].sum() - 1, root)
        for vec_id, root in components.items()
    }


def test_dense_cluster_cost_is_linear_in_its_size(spark, monkeypatch):
    rng = np.random.default_rng(4)
    cluster = 1 + rng.normal(0, 0.01, (4_000, 16))
    outliers = rng.normal(size=(20, 16))
    rows = [
        (n, vector, 0)
        for n, vector in enumerate([*cluster.tolist(), *outliers.tolist()])
    ]
    original_verify = embeddings._verify
    row_counts = []

    def verify_spy(tiles, threshold):
        row_counts.append(tiles.count())
        return original_verify(tiles, threshold)

    monkeypatch.setattr(embeddings, "_verify", verify_spy)
    monkeypatch.setattr(embeddings, "MAX_BLOCK_ROWS", 100)
    actual = index_by_key(
        find_near_duplicate_vectors(make_vectors_df(spark, rows)), "vec_id"
    )
    assert {
        (actual[n]["n_links"], actual[n]["component_id"]) for n in range(4_000)
    } == {(3_999, 0)}
    assert sum(row_counts) < 2 * len(rows)


@pytest.mark.parametrize("target, least, most", [(0.999, 0.99, 1), (0.01, 0.3, 0.9)])
def test_recall_tracks_target_and_is_estimated_correctly(
    spark, planted, target, least, most
):
    rows, adjacency = planted
    sparse_rows = [
        row
        for row in rows
        if adjacency[row[0]].sum() < 3 and not 1_100 <= row[0] < 2_000
    ]
    ids = [vec_id for vec_id, _, _ in sparse_rows]
    true_links = dict(zip(ids, adjacency[np.ix_(ids, ids)].sum(axis=1)))
    df = make_vectors_df(spark, sparse_rows)
    result = stage(
        find_near_duplicate_vectors(df, 0.98, target, sample_rows=500, cell_rows=2)
    )
    found_links = {
        key: row["n_links"] for key, row in index_by_key(result, "vec_id").items()
    }
    assert all(found_links[vec_id] <= true_links[vec_id] for vec_id in ids)
    assert least <= sum(found_links.values()) / sum(true_links.values()) <= most

    query_ids = [vec_id for vec_id in ids if vec_id % 5 == 0]
    recall = sum(found_links[vec_id] for vec_id in query_ids) / sum(
        true_links[n] for n in query_ids
    )
    assert estimate_link_recall(df, result, every=5) == pytest.approx(recall)


def test_index_probes_few_cells_in_distance_order():
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(2_000, 21)))
    index = fit_index(vectors, 12, 0.98, 0.99)
    left, right = index.distances(vectors[:200])
    probes = index.nearest_cells(vectors[:200])
    for left_distances, right_distances, cells in zip(left, right, probes):
        distances = (left_distances[:, None] + right_distances).ravel()
        assert (
            cells
            == distances.argsort()[
                : (distances <= distances.min() + index.reach).sum()
            ].tolist()
        )
    assert np.mean([len(cells) for cells in probes]) < 12 * 12 / 10
    exhaustive_probes = index._replace(reach=9.0).nearest_cells(vectors[:3])
    assert all(sorted(cells) == list(range(12 * 12)) for cells in exhaustive_probes)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    input_rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    input_rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 1)]
    input_rows += [(23, [1.0, 2.0, 0.0], 0), (None, None, None)]
    singletons = [
        (vec_id, 0, vec_id, vec_id is not None) for vec_id, _, _ in input_rows
    ]
    input_rows += [(30, [1.0, 2.0], 0), (30, [1.0, 2.0], 0), (None, [1e300, 2e300], 0)]
    input_rows += [
        (31, [1e-300, 2e-300], 0),
        (40, [5.0], 0),
        (41, [7.0], 0),
        (42, [-7.0], 0),
    ]
    linked = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (None, 3, 30, False),
        (31, 3, 30, False),
    ]
    linked += [(40, 1, 40, True), (41, 1, 40, False), (42, 0, 42, True)]

    df = with_colliding_columns(make_vectors_df(spark, input_rows)).withColumn(
        "n_links", lit("mine")
    )
    actual = [
        tuple(row.values()) for row in collect_rows(find_near_duplicate_vectors(df))
    ]
    assert sorted(actual, key=str) == sorted(singletons + linked, key=str)


@pytest.mark.parametrize("given", [[], [(1, None, 0)], [(1, [2.0], 0)]])
def test_handles_empty_or_single_row_input(spark, given):
    df = make_vectors_df(spark, given)
    actual = [
        tuple(row.values()) for row in collect_rows(find_near_duplicate_vectors(df))
    ]
    assert actual == [(1, 0, 1, True)] * len(given)
