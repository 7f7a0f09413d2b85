"""Tests that jobs shuffle and write only the affected rows, regardless of warehouse size."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col, expr, lit

from oddsmill import Warehouse, tables
from oddsmill.gold import marts, publish
from oddsmill.operators import joins
from oddsmill.plans import jobs
from oddsmill.sources.scratch import ScratchSpace
from oddsmill.sources.warehouse import Version
from oddsmill.streaming import end_to_end
from tests.story import FIRST, FIRST_RUN_RESPONSES, SECOND, response
from tests.support import assert_same_rows, index_by_key, create_table_df

STORED_ROW_COUNT = 30_000


@pytest.fixture
def unaided(spark, tmp_path, monkeypatch):
    """Return a warehouse with broadcasting of keys and tables disabled."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Warehouse(session, str(tmp_path / "unaided"))


@contextmanager
def rows_moved(spark):
    """Yield a [rows shuffled, rows written] list that is populated when the block exits."""
    sc = spark.sparkContext._jsc.sc()
    row_counts = [0, 0]
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield row_counts
    sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    completed_jobs = map(
        tracker.getJobInfo, range(first_job_id, sc.dagScheduler().numTotalJobs())
    )
    for stage_id in {stage_id for job in completed_jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            row_counts[0] += stage.shuffleWriteRecords()
            row_counts[1] += stage.outputRecords()


def measure_count_and_driver_bytes(df):
    """Return the row count and the bytes that tasks sent to the driver while computing it."""
    tracker = df.sparkSession.sparkContext.statusTracker()
    sc = df.sparkSession.sparkContext._jsc.sc()
    first_job_id = sc.dagScheduler().numTotalJobs()
    count = df.count()
    sc.listenerBus().waitUntilEmpty()
    completed_jobs = map(
        tracker.getJobInfo, range(first_job_id, sc.dagScheduler().numTotalJobs())
    )
    stage_ids = filter(
        tracker.getStageInfo,
        {stage_id for job in completed_jobs for stage_id in job.stageIds},
    )
    return count, sum(
        sc.statusStore().lastStageAttempt(stage_id).resultSize()
        for stage_id in stage_ids
    )


def make_minimal_markets(spark, count):
    """Build markets with a synthetic 64-digit hex condition ID and all other fields null."""
    columns = {
        name: lit(None).cast(sql_type)
        for name, sql_type in tables.SILVER_MARKETS.types.items()
    }
    return spark.range(count).withColumns(
        columns | dict(condition_id=expr("sha2(hex(id), 256)"))
    )


def test_large_batch_keys_are_not_collected_to_driver(spark, warehouse):
    with warehouse.transaction() as txn, ScratchSpace(spark) as scratch:
        txn.replace(tables.SILVER_MARKETS, make_minimal_markets(spark, 120_000))
        keys_df = scratch.stage(make_minimal_markets(spark, 100_000)).select(
            "condition_id"
        )
        count, driver_bytes = measure_count_and_driver_bytes(
            txn.read(tables.SILVER_MARKETS, keys=keys_df)
        )
    assert count == 100_000 and driver_bytes < 2_000_000


def test_large_delete_keys_are_not_collected_to_driver(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace(tables.SILVER_MARKETS, make_minimal_markets(spark, 120_000))
        tombstones_df = make_minimal_markets(spark, 100_000).withColumn(
            "is_removed", lit(True)
        )
        txn.patch(tables.SILVER_MARKETS, tombstones_df)
    count, driver_bytes = measure_count_and_driver_bytes(
        warehouse.read(tables.SILVER_MARKETS)
    )
    assert count == 20_000 and driver_bytes < 2_000_000


def test_small_run_on_large_warehouse_shuffles_and_writes_only_affected_rows(unaided):
    spark = unaided.spark
    with unaided.transaction() as txn:
        for table in tables.SILVER_TABLES:
            id_columns = {
                name: col("id") for name in table.types if name.endswith("_id")
            }
            columns = dict.fromkeys(table.types, lit(None)) | id_columns
            txn.replace(table, spark.range(STORED_ROW_COUNT).withColumns(columns))
    publish.refresh(unaided)

    with rows_moved(spark) as row_counts:
        jobs.run(
            unaided, create_table_df(spark, tables.API_RESPONSES, FIRST_RUN_RESPONSES)
        )
    assert all(0 < count < STORED_ROW_COUNT / 20 for count in row_counts)
    for mart, build_mart in marts.MART_BUILDERS.items():
        assert_same_rows(unaided.read(mart), build_mart(unaided.read))


def test_batch_cost_is_independent_of_history_and_late_quote_scans_only_its_run(
    unaided, monkeypatch
):
    monkeypatch.setattr(publish, "REBUILD_SHARE", 1)

    def make_chunk(chunk_no, run_id, size):
        ids = range(chunk_no * 1_000, chunk_no * 1_000 + size)
        events = [
            dict(id=n, series=[dict(id=7)], markets=[dict(id=n, volume=1)]) for n in ids
        ]
        failure_fields = dict(
            chunk_no=chunk_no, http_status=404, requested_ids=list(map(str, ids))
        )
        return [
            response(2 * chunk_no, run_id, "/events", events, chunk_no=chunk_no),
            response(2 * chunk_no + 1, run_id, "/markets", None, **failure_fields),
        ]

    def run_and_measure_batch(rows):
        with rows_moved(unaided.spark) as row_counts:
            end_to_end.write_batch(
                unaided, create_table_df(unaided.spark, tables.API_RESPONSES, rows)
            )
            publish.refresh(unaided)
        return row_counts

    history = [
        row for n in range(1, 21) for row in make_chunk(n, (FIRST, SECOND)[n % 2], 500)
    ]
    run_and_measure_batch(history)
    assert all(
        0 < count < 1_000 for count in run_and_measure_batch(make_chunk(21, SECOND, 3))
    )

    original_scan = Version._scan
    scanned_partitions = set()

    def spy_scan(version, table, parts):
        scanned_partitions.update(part.partition for part in parts)
        return original_scan(version, table, parts)

    monkeypatch.setattr(Version, "_scan", spy_scan)
    late_quote = response(
        99, SECOND, "/markets", [dict(id=3_007, volume24hr=8)], chunk_no=3
    )
    assert max(run_and_measure_batch([late_quote])) < 300 and scanned_partitions == {
        None,
        SECOND,
    }
    assert (
        index_by_key(unaided.read(tables.EVENT_SUMMARY), "event_id")["3007"][
            "total_volume24hr"
        ]
        == 8
    )
