"""Tests that large batches look up stored rows once and steps block only on their own inputs."""

from __future__ import annotations

from threading import Event

import pytest
from pyspark.sql.functions import col

from oddsmill import tables
from oddsmill.session import side_by_side
from oddsmill.silver import build, payloads
from oddsmill.sources.scratch import ScratchSpace
from oddsmill.streaming import end_to_end
from tests.story import FIRST_RUN_RESPONSES
from tests.support import assert_same_rows, create_table_df, create_df_from_columns
from tests.test_incremental import make_minimal_markets, rows_moved

SCORES = tables.Table(
    "silver", "scores", ("team", "day"), dict(team="string", day="int", n="int")
)


def test_large_keyed_read_shuffles_each_row_and_key_once(spark, warehouse):
    with warehouse.transaction() as txn, ScratchSpace(spark) as scratch:
        txn.replace(tables.SILVER_MARKETS, make_minimal_markets(spark, 90_000))
        txn.patch(tables.SILVER_MARKETS, make_minimal_markets(spark, 40_000))
        keys_df = scratch.stage(make_minimal_markets(spark, 80_000)).select(
            "condition_id"
        )
        with rows_moved(spark) as row_counts:
            assert txn.read(tables.SILVER_MARKETS, keys=keys_df).count() == 80_000
    assert row_counts[0] < 90_000 + 40_000 + 80_000 + 100


def test_keyed_reads_and_revisions_match_full_table_read(spark, warehouse):
    def make_scores(days, n, deleted_days=()):
        df = create_df_from_columns(
            spark, team=["a"] * len(days), day=days, n=[n] * len(days)
        )
        return df.withColumn("is_removed", col("day").isin(*deleted_days))

    with warehouse.transaction() as txn:
        txn.replace(SCORES, make_scores([1, 2, 3, 4, 4, None], 0))
        txn.patch(SCORES, make_scores([1, 2, 3, None], 1, deleted_days=[2]))
        txn.patch(SCORES, make_scores([2, 3, 5], 2, deleted_days=[3]))
    version = warehouse.current()
    keys_df = create_df_from_columns(spark, team=["a", "a", "b"])

    expected_scores = [(1, 1), (2, 2), (4, 0), (4, 0), (5, 2), (None, 0), (None, 1)]
    expected = [dict(team="a", day=day, n=n) for day, n in expected_scores]
    assert_same_rows(version.read(SCORES), expected)
    assert_same_rows(version.read(SCORES, keys=keys_df), expected)
    day_3_revisions_df = (
        version.revisions(SCORES, keys_df)
        .filter("day = 3")
        .select("revision", "n", "is_removed")
    )
    assert sorted(day_3_revisions_df.collect()) == [
        (0, 0, False),
        (1, 1, False),
        (2, 2, True),
    ]


def test_events_upsert_does_not_wait_for_market_parsing(spark, warehouse, monkeypatch):
    original_typed = payloads.typed
    original_upsert = build.upsert
    events_upserted = Event()

    def blocking_typed(entity, raw_df):
        assert entity is not payloads.MARKETS or events_upserted.wait(timeout=120)
        return original_typed(entity, raw_df)

    def spy_upsert(txn, scratch, target, *args, **kwargs):
        if target is build.EVENTS:
            events_upserted.set()
        return original_upsert(txn, scratch, target, *args, **kwargs)

    monkeypatch.setattr(payloads, "typed", blocking_typed)
    monkeypatch.setattr(build, "upsert", spy_upsert)
    end_to_end.write_batch(
        warehouse, create_table_df(spark, tables.API_RESPONSES, FIRST_RUN_RESPONSES)
    )
    assert not warehouse.read(tables.SILVER_MARKETS).isEmpty()


def test_unawaited_failure_is_raised_after_all_steps_finish(spark):
    with pytest.raises(ZeroDivisionError), side_by_side(spark) as submit:
        submit(divmod, 1, 0)
        count_future = submit(spark.range(5).count)
    assert count_future.done() and count_future.result() == 5
