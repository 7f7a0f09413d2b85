"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, xxhash64

from oddsmill import open_warehouse, tables
from oddsmill.functions.measures import percent
from oddsmill.operators import laplacian
from oddsmill.operators.components import connected_components
from oddsmill.operators.ranking import (
    hash_range_bucket,
    add_row_numbers,
    add_prefix_sums,
)
from oddsmill.session import run_concurrently
from oddsmill.silver.build import build
from oddsmill.sources.scratch import ScratchSpace
from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    create_df_from_columns,
    utc,
)


def test_silver_build_is_incremental_order_independent_and_idempotent(
    spark, messy_dir, messy_data
):
    input_tables = (*tables.RAW_TABLES, *tables.SILVER_TABLES)
    warehouse = open_warehouse(spark, data_dir=messy_dir, adopt=input_tables)
    runs = sorted({row["run_id"] for row in messy_data[tables.RAW_EVENTS]})
    assert build(warehouse, runs[3:4]) == runs[3:4]
    assert build(warehouse, until=runs[1]) == runs[:2]
    assert build(warehouse) == [runs[2], *runs[4:]]
    assert build(warehouse) == []
    before_replay = warehouse.current()
    build(warehouse, runs, now=utc(2030, 1, 1))

    expected = brute_force.simulate_silver_build(messy_data)
    for table in tables.SILVER_TABLES:
        assert_same_rows(
            before_replay.read(table).select(*table.columns), expected[table]
        )
        assert index_by_key(warehouse.read(table), *table.key) == index_by_key(
            before_replay.read(table), *table.key
        )


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "11")
    values = random.Random(1).sample(range(100_000), 3_000)
    groups = ["hot" if value % 5 else f"group {value % 7}" for value in values]
    df = create_df_from_columns(session, group=groups, value=values)

    numbered = index_by_key(add_row_numbers(df, [desc("value")], ["group"]), "value")
    for group in set(groups):
        members = sorted(
            (v for v, g in zip(values, groups) if g == group), reverse=True
        )
        assert [numbered[value]["row_no"] for value in members] == list(
            range(len(members))
        )


def test_prefix_sums_span_buckets_in_every_group_including_null(spark):
    values = random.Random(1).sample(range(100_000), 500)
    df = create_df_from_columns(
        spark, group=[value % 3 or None for value in values], value=values
    )
    df = df.withColumn("draw", xxhash64("value"))
    bucket = hash_range_bucket(df, col("draw"))
    actual = collect_rows(
        add_prefix_sums(df, {"ahead": "value"}, bucket, ["draw"], ["group"])
    )
    assert len(actual) == len(values)
    for row in actual:
        preceding = (
            r["value"]
            for r in actual
            if r["group"] == row["group"] and r["draw"] < row["draw"]
        )
        assert row["ahead"] == sum(preceding)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(f"chain {n:03}", f"chain {n + 1:03}") for n in range(300)]
    edges += [("hub", f"spoke {n}") for n in range(200)] * 2 + [("alone", "alone")]
    edges += [
        (str(rng.randrange(150)), str(rng.randrange(150, 300))) for _ in range(150)
    ]

    expected = {}
    for a, b in edges:
        merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected |= dict.fromkeys(merged, merged)

    a, b = map(list, zip(*edges))
    actual = {}
    for node, row in index_by_key(
        connected_components(create_df_from_columns(spark, a=a, b=b)), "node"
    ).items():
        actual.setdefault(row["component"], set()).add(node)
    assert set(map(frozenset, actual.values())) == set(expected.values()) - {
        frozenset(["alone"])
    }
    assert all(label in members for label, members in actual.items())


@pytest.mark.parametrize("arcs_per_lane", [500, 2], ids=["whole hub", "split hub"])
def test_laplacian_solver_matches_dense_solution(spark, monkeypatch, arcs_per_lane):
    monkeypatch.setattr(laplacian, "ARCS_PER_LANE", arcs_per_lane)
    rng = random.Random(3)
    edges = [(0, n) for n in range(1, 8)] + [(1, 2), (2, 3), (7, 8), (9, 10)]
    weights = [rng.choice([1, 1, 2, 400]) for _ in edges]
    rhs = [rng.uniform(-9, 9) for _ in range(11)]
    matrix = np.eye(11)
    for (a, b), weight in zip(edges, weights):
        matrix[[a, b, a, b], [a, b, b, a]] += [weight, weight, -weight, -weight]

    a, b = ([str(node) for node in endpoints] for endpoints in zip(*edges))
    degrees = [int(entry) - 1 for entry in matrix.diagonal()]
    solution_df = laplacian.solve(
        create_df_from_columns(spark, a=a, b=b, weight=weights),
        create_df_from_columns(
            spark, node=list(map(str, range(11))), degree=degrees, load=rhs
        ),
    )
    actual = index_by_key(solution_df, "node")
    expected = np.linalg.solve(matrix, rhs)
    assert [actual[str(node)]["x"] for node in range(11)] == pytest.approx(
        expected, abs=2e-9
    )


def test_laplacian_solver_never_broadcasts(spark, monkeypatch):
    original_stage_measured = ScratchSpace.stage_measured
    plans = []

    def capture_plan(scratch, df, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stage_measured(scratch, df, **metrics)

    monkeypatch.setattr(ScratchSpace, "stage_measured", capture_plan)
    laplacian.solve(
        create_df_from_columns(spark, a=["x"], b=["y"], weight=[1]),
        create_df_from_columns(spark, node=["x", "y"], degree=[1, 1], load=[3.0, -3.0]),
    )
    assert "Join" in plans[-1] and not any("Broadcast" in plan for plan in plans)


def test_percent_is_exact_near_half_up_rounding_boundaries(spark):
    cases = [
        ("1", "800"),
        ("-1", "800"),
        ("1", "-800"),
        ("-1", "-3"),
        ("0", "-3"),
        ("2", "3"),
    ]
    cases += [
        ("99999999999.999999", "80000000000000"),
        ("99999999999999.999999", "0.000001"),
    ]
    numerators, denominators = map(list, zip(*cases, ("5", "0")))
    percent_col = percent(
        col("part").cast(tables.MONEY), col("whole").cast(tables.TOTAL)
    )
    actual = collect_rows(
        create_df_from_columns(spark, part=numerators, whole=denominators).select(
            percent_col.alias("share")
        )
    )
    with localcontext(prec=80):
        exact = [
            100 * Decimal(numerator) / Decimal(denominator)
            for numerator, denominator in cases
        ]
        expected = [value.quantize(Decimal("0.01"), ROUND_HALF_UP) for value in exact]
    assert [row["share"] for row in actual] == [*expected, None]


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext

    def set_owner(name):
        inherited = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        spark.range(1).collect()
        return inherited, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "parent")
    actual = run_concurrently(
        spark, lambda: set_owner("one"), lambda: set_owner("other")
    )
    assert actual == [("parent", "one"), ("parent", "other")]
