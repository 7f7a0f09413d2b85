"""Test SimHash clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from oddsmill.llm.queries import simhash_duplicates
from oddsmill.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    find_near_duplicate_texts,
)
from oddsmill.sources.scratch import ScratchSpace
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    reference_components,
    make_edge_case_rows,
    with_colliding_columns,
    words,
)
from tests.support import index_by_key, collect_rows, create_df_from_columns


def reference_fingerprint(text):
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1)) if tokens]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_clusters(fingerprints, max_distance=2):
    pairs = combinations(fingerprints.items(), 2)
    links = (
        (a, b)
        for (a, hash_a), (b, hash_b) in pairs
        if hamming_distance(hash_a, hash_b) <= max_distance
    )
    return reference_components(fingerprints, links)


def test_sample_fingerprints_and_clusters_match_reference(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    clusters = reference_clusters(fingerprints)
    actual = index_by_key(simhash_duplicates(spark, sample_dir), "doc_id")
    assert {key: tuple(row.values())[1:] for key, row in actual.items()} == {
        key: (f"{value:016x}", clusters[key], clusters[key] == key)
        for key, value in fingerprints.items()
    }


@pytest.mark.parametrize(
    "max_distance, bucket_rows", [(0, 3), (1, 3), (2, 3), (2, 999), (3, 3)]
)
def test_links_preserve_connectivity_with_oversized_buckets(
    spark, max_distance, bucket_rows
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for cluster_size in (400, 40, 40, 12, 12, 12, *[3] * 60):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    signed = [value - 2**63 for value in fingerprints]
    with ScratchSpace(spark) as scratch:
        links_df = find_hamming_links(
            create_df_from_columns(spark, node=signed),
            max_distance,
            scratch,
            bucket_rows,
        )
        links = [tuple(link) for link in links_df.collect()]
    assert all(0 < hamming_distance(a, b) <= max_distance for a, b in links)
    assert reference_components(signed, links) == reference_clusters(
        dict(zip(signed, signed)), max_distance
    )


def test_dense_cluster_is_connected_without_enumerating_all_pairs(spark):
    with ScratchSpace(spark) as scratch:
        links = (
            find_hamming_links(spark.range(4_096).toDF("node"), 2, scratch)
            .distinct()
            .collect()
        )
    assert set(reference_components(range(4_096), links).values()) == {0}
    num_close_pairs = 4_096 * (12 + 66) / 2
    assert len(links) < num_close_pairs / 2


def test_edited_copies_are_clustered_with_original(spark):
    rng = random.Random(3)
    text = words(rng, 3_000)
    input_rows = [(99, " ".join(words(rng, 3_000)))]
    for doc_id in range(30):
        text[rng.randrange(len(text))] = "EDITED"
        input_rows.append((doc_id, " ".join(text)))
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in input_rows}
    actual = index_by_key(
        find_near_duplicate_texts(documents(spark, input_rows)), "doc_id"
    )
    clusters = {key: row["component_id"] for key, row in actual.items()}
    assert clusters == reference_clusters(fingerprints)
    assert len(set(clusters.values())) < len(set(fingerprints.values()))


def test_handles_edge_case_rows(spark):
    input_rows = make_edge_case_rows(60_000)
    input_rows += [
        (None, input_rows[4][1]),
        (8, "One\x0bTWO"),
        (9, "one two"),
        (10, "ÉA"),
        (11, "éa"),
    ]
    docs = with_colliding_columns(documents(spark, input_rows))
    rows = collect_rows(find_near_duplicate_texts(docs))
    component_ids = [1, 1, 1, 4, 5, 5, 6, 6, None, 1, 7, 5, 8, 8, 10, 11]
    expected = [
        (row[0], reference_fingerprint(row[1]), component_id)
        for row, component_id in zip(input_rows, component_ids)
    ]
    actual = [
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"]) for row in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    deduplicated = collect_rows(drop_near_duplicates(docs))
    assert sorted(row["doc_id"] or 0 for row in deduplicated) == [
        0,
        1,
        4,
        5,
        6,
        6,
        7,
        8,
        10,
        11,
    ]
    assert_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []
