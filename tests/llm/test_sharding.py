"""Test that shards are balanced, slots are contiguous, and few links cross shards."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit

from oddsmill.llm.queries import document_shards
from oddsmill.llm.sharding import assign_shards, build_links_by_key, write_shards
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import index_by_key, collect_rows, create_df_from_columns


def get_relative_shard_sizes(rows, num_shards):
    """Assert that slots are contiguous and return each shard's size relative to the mean."""
    rows_by_shard = [
        [row for row in rows if row["shard"] == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    sizes = [sum(row["size"] for row in shard_rows) for shard_rows in rows_by_shard]
    return [size * num_shards / sum(sizes) for size in sizes]


def group_shards_by(rows, column):
    groups = defaultdict(set)
    for row in rows:
        groups[row[column]].add(row["shard"])
    return groups


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    rows = index_by_key(document_shards(spark, sample_dir), "doc_id")
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        row = rows[doc["doc_id"]]
        text_bytes = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert (row["law"], row["grown_shard"]) == ("bytes", None)
    assert all(
        0.95 < load < 1.05 for load in get_relative_shard_sizes(list(rows.values()), 8)
    )
    assert all(
        len(shards) == 1
        for shards in group_shards_by(rows.values(), "text_crc32").values()
    )


def test_oversized_group_fills_one_shard_and_is_split(spark):
    rng = random.Random(1)
    hot_text = generate_text(rng)
    docs = documents(
        spark,
        [(n, hot_text if n % 3 == 0 else generate_text(rng)) for n in range(1_500)],
    )
    rows = collect_rows(assign_shards(docs, build_links_by_key(docs, col("text"))))
    assert all(0.98 < load < 1.02 for load in get_relative_shard_sizes(rows, 8))
    primary_shard = index_by_key(rows, "doc_id")[0]["shard"]
    assert (
        sum(row["text"] == hot_text and row["shard"] == primary_shard for row in rows)
        > 0.9 * 1_500 / 8
    )


@pytest.mark.parametrize("hot_id", [7, None])
def test_heavily_duplicated_row_is_distributed_evenly(spark, hot_id):
    input_rows = [(n, f"text {n:04}") for n in range(10, 810)] + [
        (hot_id, "text same")
    ] * 400
    docs = documents(spark, input_rows).withColumn("tags", create_map(lit("a"), lit(1)))
    rows = collect_rows(assign_shards(docs, build_links_by_key(docs, col("text"))))
    assert len(rows) == len(input_rows) and get_relative_shard_sizes(rows, 8) == [1] * 8
    assert len(group_shards_by(rows, "doc_id")[hot_id]) == 8


def test_label_propagation_finds_communities_when_every_document_is_linked(spark):
    rng = random.Random(2)
    pairs = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(1_200) for _ in range(4)
    ]
    pairs = [(a, b) for a, b in pairs if a != b]
    docs = documents(spark, [(n, "x" * rng.randint(50, 150)) for n in range(1_200)])
    links = create_df_from_columns(spark, **dict(zip("ab", map(list, zip(*pairs)))))

    def compute_edge_cut_ratio(steps):
        rows = index_by_key(
            assign_shards(docs, links, 4, max_steps=steps, slack=0.02), "doc_id"
        )
        assert all(
            0.92 < load < 1.04
            for load in get_relative_shard_sizes(list(rows.values()), 4)
        )
        return sum(rows[a]["shard"] != rows[b]["shard"] for a, b in pairs) / len(pairs)

    assert compute_edge_cut_ratio(0) > 0.7 and compute_edge_cut_ratio(5) < 0.2


def test_assignment_is_deterministic_across_shuffle_partition_counts(spark):
    results = []
    for num_partitions in (1, 7):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        docs = documents(session, [(n, str(n % 150)) for n in range(200)])
        results.append(
            index_by_key(
                assign_shards(docs, build_links_by_key(docs, col("text")), 3), "doc_id"
            )
        )
    assert results[0] == results[1]


def test_assigns_and_writes_shards_for_edge_case_rows_and_links(spark, tmp_path):
    docs = with_colliding_columns(documents(spark, make_edge_case_rows()))
    links = create_df_from_columns(
        spark, a=[1, 1, 2, 3, None, 77], b=[2, 2, 1, 3, 4, 5]
    )
    assigned_df = assign_shards(docs, links, 3)
    rows = collect_rows(assigned_df)
    assert len(rows) == len(make_edge_case_rows(0)) and get_relative_shard_sizes(
        rows, 3
    )
    assert all(row["size"] == len((row["text"] or "").encode()) + 1 for row in rows)
    shards_by_doc = group_shards_by(rows, "doc_id")
    assert (
        len(shards_by_doc[5]) == len(shards_by_doc[6]) == 1
        and shards_by_doc[1] == shards_by_doc[2]
    )
    assert_columns_preserved(rows, "size", "shard", "slot")

    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(
            range(sum(shard_dir.name == f"shard={row['shard']}" for row in rows))
        )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        collect_rows(assign_shards(docs, build_links_by_key(docs, col("text")))) == []
    )
