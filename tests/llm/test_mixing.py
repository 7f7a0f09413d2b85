"""Test source mixing against plain Python reference implementations."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from oddsmill.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from oddsmill.llm.queries import source_mix
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import index_by_key, collect_rows, create_df_from_columns


def reference_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, share in shares.items()
            if share > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def assert_targets_are_met(rows):
    groups = group_by_source(rows)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in groups.items()
    }
    sorted_sources = sorted(groups, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = reference_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for source, source_rows in groups.items():
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert all(
            row["target"] == pytest.approx(targets[source]) for row in source_rows
        )
        deviation = abs(sum(row["taken"] for row in source_rows) - targets[source])
        assert deviation <= max(row["size"] for row in source_rows) / 2 + 1e-6
        copies = [row["copies"] for row in source_rows]
        assert max(copies) <= min(2, min(copies) + 1)


def test_sample_sources_meet_their_targets(spark, sample_dir):
    rows = index_by_key(source_mix(spark, sample_dir), "doc_id")
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        assert rows[doc["doc_id"]]["size"] == len(
            re.findall(r"[^ \t-\r]+", doc["text"])
        )
    assert_targets_are_met(rows.values())


def test_skewed_source_is_sampled_in_key_order_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["Z", "a", "a", "é", "\U0001f600", "\uffff", None]
    input_rows = [
        (n, generate_text(rng, rng.randint(0, 90)), rng.choice(sources))
        for n in range(900)
    ]
    plans = []
    for num_partitions in (1, 13):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        docs = documents(session, input_rows)
        plan = plan_mix(docs, assign_cyclic_weights(docs, [3, 1, 2]), 1.5, seed=7)
        plans.append(
            index_by_key(plan.withColumn("hash", xxhash64(lit(7), "key")), "doc_id")
        )
    assert plans[0] == plans[1]
    assert_targets_are_met(plans[0].values())

    def sampling_key(row):
        return -math.log(row["hash"] % 2**64 / 2**64) / (row["quality"] or 1e-9)

    for source_rows in group_by_source(plans[0].values()).values():
        copies = [row["copies"] for row in sorted(source_rows, key=sampling_key)]
        assert copies == sorted(copies, reverse=True)


def test_heavily_duplicated_rows_are_sampled_individually(spark):
    input_rows = [(n, f"text {n}", "one") for n in range(10, 6_010)] + [
        (7, "same text", "one")
    ] * 3_000
    docs = documents(spark, input_rows)
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1]), 1.5)
    rows = collect_rows(plan)
    assert len(rows) == len(input_rows)
    assert_targets_are_met(rows)
    copies = sum(row["copies"] for row in rows if row["doc_id"] == 7)
    assert 4_000 < copies < 5_400

    mixed = collect_rows(apply_mix(docs, plan).withColumn("task", spark_partition_id()))
    partition_counts = Counter(row["task"] for row in mixed if row["doc_id"] == 7)
    assert (
        len(mixed) == 13_500
        and partition_counts.total() == copies
        and len(partition_counts) > 1
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'one' AS source"
    )
    weights = create_df_from_columns(spark, source=["one"], weight=[1])
    plan = plan_mix(docs, weights, 0.02, quality=col("doc_id") % 2 * 3 + 1)
    sample_counts = Counter(
        row["quality"] for row in collect_rows(plan.filter("copies > 0"))
    )
    assert sample_counts.total() == 800 and sample_counts[4] / sample_counts[
        1
    ] == pytest.approx(4, rel=0.25)


def test_sources_without_valid_weight_are_not_sampled(spark):
    sources = ["good", "twice", "zero", "null", "nan", "absent"]
    docs = documents(spark, [(n, "two words", sources[n % 6]) for n in range(60)])
    weights = create_df_from_columns(
        spark,
        source=[*sources[:5], "twice", "unknown"],
        weight=[1.0, 1.0, 0.0, None, math.nan, 1.0, 5.0],
    )
    sampled_sizes = Counter()
    for row in collect_rows(
        plan_mix(docs, weights, 0.5, max_epochs=9, quality=lit(math.nan))
    ):
        sampled_sizes[row["source"]] += row["taken"]
    assert +sampled_sizes == {"good": 20, "twice": 40}


def test_handles_edge_case_rows(spark):
    docs = with_colliding_columns(
        documents(spark, [*make_edge_case_rows(), (8, None, "only blanks")])
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, [3, 1, 2]), 1.5)
    rows = collect_rows(plan)
    mixed = collect_rows(apply_mix(docs, plan))
    assert len(rows) == docs.count()
    assert_targets_are_met(rows)
    expected_counts = Counter(
        (r["doc_id"], r["source"]) for r in rows for _ in range(r["copies"])
    )
    assert Counter((row["doc_id"], row["source"]) for row in mixed) == expected_counts
    assert list(mixed[0]) == docs.columns
    assert_columns_preserved(mixed)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1]))
    assert collect_rows(plan) == collect_rows(apply_mix(docs, plan)) == []
