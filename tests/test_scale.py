"""Test physical plans for large inputs, with broadcast joins disabled and a skewed join key."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from oddsmill import catalog, open_warehouse, tables
from oddsmill.bronze.load import load_table
from oddsmill.gold import shortlists
from oddsmill.ingest.market_merge import merge_per_run, extract_market_occurrences
from oddsmill.ingest.responses import decode
from oddsmill.operators import joins, rows
from oddsmill.sources.folders import read_landed_responses
from oddsmill.sources.scratch import stage

QUERIES = catalog.queries()


@pytest.fixture
def large(spark, monkeypatch):
    """Return a Spark session that treats every input as large."""
    monkeypatch.setattr(rows, "SPREAD_BYTES_PER_CORE", 0)
    monkeypatch.setattr(joins, "SALT_FROM_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set("spark.sql.debug.maxToStringFields", "200")
    return session


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how, hot", [("left", "0"), ("inner", "0"), ("left", "NULL")])
def test_salted_join_balances_skewed_key_and_matches_plain_join(large, how, hot):
    key_expr = f"CASE WHEN id % 3 = 0 THEN {hot} WHEN id % 100 = 1 THEN 1 ELSE id % 5000 END AS key"
    facts_df = large.range(30_000).selectExpr("id", key_expr)
    lookup_df = large.range(4_000).selectExpr("id AS key", "id * 2 AS value")

    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], "id", how)
    expected_df = facts_df.join(lookup_df, "key", how)
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.12 * sum(partition_sizes)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("typed_markets", 0),
        ("nested_children_flatten", 0),
        ("two_pass_market_merge", 1),
        ("market_state_history", 1),
        ("stale_market_snapshots", 1),
        ("market_outcomes", 1),
        ("price_movers", 2),
    ],
)
def test_json_is_scanned_once_and_never_parsed_in_a_filter(
    large, messy_dir, name, shuffles
):
    plan = get_executed_plan(QUERIES[name](large, messy_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not re.search(r"Filter .*(from_json|parseJson)", plan)


@pytest.mark.parametrize("name", ["price_movers", "top_markets_per_series"])
def test_top_n_per_group_applies_partial_limit_before_shuffle(large, messy_dir, name):
    assert re.search(
        r"WindowGroupLimit .* 25, Partial",
        get_executed_plan(QUERIES[name](large, messy_dir)),
    )


def test_event_mart_prunes_unused_market_columns(large, messy_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        shortlists, "stage", lambda df: plans.append(get_executed_plan(df)) or stage(df)
    )
    QUERIES["most_concentrated_events"](large, messy_dir)
    (plan,) = plans
    assert "title:" not in plan
    (read_schema,) = re.findall(r"silver_markets.*ReadSchema: (.*)", plan)
    assert read_schema == "struct<event_id:string,volume24hr:decimal(20,6)>"
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name", ["quality_gate", "layer_row_counts", "id_list_coverage"]
)
def test_cross_table_counts_avoid_joins_and_payload_reads(large, messy_dir, name):
    assert not re.search(
        "Join|raw_payload", get_executed_plan(QUERIES[name](large, messy_dir))
    )


def test_top_market_keys_are_pushed_down_to_wide_column_scan(large, messy_dir):
    plan = get_executed_plan(QUERIES["top_markets_by_volume24hr"](large, messy_dir))
    (pushed_filters,) = re.findall(r"silver_markets.*PushedFilters: (.*)", plan)
    assert "In(condition_id" in pushed_filters


def test_bronze_merge_shuffles_market_payload_once(large, messy_dir):
    plan = get_executed_plan(
        merge_per_run(
            extract_market_occurrences(decode(read_landed_responses(large, messy_dir)))
        )
    )
    assert (plan.count("partial_max(listing"), plan.count("Exchange")) == (1, 3)
    assert len(re.findall(r"PushedFilters: .*EqualTo\(endpoint", plan)) == 2


def test_large_key_set_prunes_files_and_filters_rows(large, monkeypatch):
    monkeypatch.setattr(joins, "PRUNE_FROM_BYTES", 0)
    table_df = stage(
        large.range(0, 40_000, numPartitions=8).selectExpr("string(id) AS id")
    )
    keys_df = large.range(-50, 1_000).selectExpr("string(id) AS id")
    assert joins.prune_files_by_keys(table_df, keys_df).count() == 5_000

    monkeypatch.setattr(joins, "FILTER_WORDS", 256)
    assert 1_000 < joins.approx_semi_join(table_df, keys_df).count() < 1_600
    assert {int(row.id) for row in joins.semi_join(table_df, keys_df).collect()} == set(
        range(1_000)
    )


def test_single_run_read_uses_partition_pruning(large, messy_dir):
    warehouse = open_warehouse(large)
    runs = load_table(
        warehouse, tables.RAW_SERIES, read_landed_responses(large, messy_dir)
    )
    single_run_df = warehouse.current().read(tables.RAW_SERIES, runs[:1])
    assert len({file.rpartition("/")[0] for file in single_run_df.inputFiles()}) == 1
    plan = get_executed_plan(
        warehouse.read(tables.RAW_SERIES).filter(col("run_id") == runs[0])
    )
    assert re.search(rf"PartitionFilters: \[[^\]]*{runs[0]}", plan)
