"""Tests for warehouse transactions, table storage and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from oddsmill import Warehouse
from oddsmill.operators import joins
from oddsmill.sources import warehouse as storage
from oddsmill.sources.scratch import ScratchSpace, new_scratch_dir
from oddsmill.sources.warehouse import WriteConflictError
from oddsmill.tables import Table
from tests.support import collect_rows, create_df_from_columns

COLUMNS = dict(run="string", id="bigint", value="string")
UNPARTITIONED_TABLE = Table("test", "plain", ("run", "id"), COLUMNS)
PARTITIONED_TABLE = Table("test", "by_run", ("run", "id"), COLUMNS, partition="run")


def rows(spark, *records):
    return create_df_from_columns(spark, **dict(zip(COLUMNS, map(list, zip(*records)))))


def content(source, table):
    return sorted(tuple(row.values()) for row in collect_rows(source.read(table)))


def write(warehouse, operation, table, *records):
    with warehouse.transaction() as txn:
        getattr(txn, operation)(table, rows(warehouse.spark, *records))


def test_multi_table_transaction_is_atomic(spark, warehouse):
    write(warehouse, "replace", UNPARTITIONED_TABLE, ("a", 1, "old"))
    with pytest.raises(PySparkException), warehouse.transaction() as txn:
        txn.replace(UNPARTITIONED_TABLE, rows(spark, ("a", 1, "new")))
        assert content(txn, UNPARTITIONED_TABLE) == [("a", 1, "new")]
        assert content(warehouse, UNPARTITIONED_TABLE) == [("a", 1, "old")]
        txn.replace(
            PARTITIONED_TABLE,
            txn.read(UNPARTITIONED_TABLE).withColumn("value", raise_error("made up")),
        )
    assert (
        content(warehouse, UNPARTITIONED_TABLE),
        content(warehouse, PARTITIONED_TABLE),
    ) == ([("a", 1, "old")], [])


def test_snapshot_is_isolated_from_later_writes(warehouse):
    write(warehouse, "replace", UNPARTITIONED_TABLE, ("a", 1, "old"))
    snapshot = warehouse.current()
    write(warehouse, "replace", UNPARTITIONED_TABLE, ("a", 1, "new"))
    assert content(snapshot, UNPARTITIONED_TABLE) == [("a", 1, "old")]


def test_partition_overwrite_preserves_other_partitions_of_external_table(
    spark, warehouse, tmp_path
):
    edge_case_runs = ["2026-03-01T06:00:00Z", "007", "a/b=c %41", "é *"]
    source_path = str(tmp_path / "source")
    rows(
        spark, ("kept", 1, "old"), *((run, 1, "old") for run in edge_case_runs)
    ).write.parquet(source_path)
    with warehouse.transaction() as txn:
        txn.create(PARTITIONED_TABLE, adopt=source_path)
    for value in ("new", "newer"):
        write(
            warehouse,
            "replace",
            PARTITIONED_TABLE,
            *((run, 2, value) for run in edge_case_runs),
        )
    with warehouse.transaction() as txn:
        txn.create(PARTITIONED_TABLE)
    expected = [("kept", 1, "old"), *((run, 2, "newer") for run in edge_case_runs)]
    assert content(warehouse, PARTITIONED_TABLE) == sorted(expected)
    assert spark.read.parquet(source_path).filter("value = 'old'").count() == 5


def test_empty_partition_value_is_rejected_instead_of_coerced_to_null(warehouse):
    with pytest.raises(ValueError, match="without a run"):
        write(
            warehouse,
            "append",
            PARTITIONED_TABLE,
            ("a", 1, "fine"),
            ("", 2, "nameless"),
        )
    assert content(warehouse, PARTITIONED_TABLE) == []


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_latest_patch_wins_and_patches_merge_without_rewriting_base(
    warehouse, monkeypatch, table
):
    monkeypatch.setattr(storage, "PATCHES_PER_TIER", 2)
    write(
        warehouse,
        "replace",
        table,
        ("a", 0, "base"),
        ("a", 9, "base"),
        ("b", 0, "base"),
    )
    base_parts = warehouse.current().layouts[table.name].parts
    with warehouse.transaction() as txn:
        txn.patch(
            table, rows(txn.spark, ("a", 9, "")).withColumn("is_removed", lit(True))
        )
    expected = {("a", 0): "base", ("b", 0): "base"}
    for step in range(1, 6):
        previous_snapshot = warehouse.current()
        write(warehouse, "patch", table, ("a", 0, f"v{step}"), ("a", step, "added"))
        expected |= {("a", 0): f"v{step}", ("a", step): "added"}
        assert content(warehouse, table) == sorted(
            (*k, value) for k, value in expected.items()
        )
        assert warehouse.current().patched_since(table, previous_snapshot).count() == 2
    parts = warehouse.current().layouts[table.name].parts
    assert parts[: len(base_parts)] == base_parts and [
        part.tier for part in parts[len(base_parts) :]
    ] == [3, 1, 1]

    with warehouse.transaction() as txn:
        txn.compact(table)
    assert {part.tier for part in txn.layouts[table.name].parts} == {0}
    assert content(warehouse, table) == sorted(
        (*k, value) for k, value in expected.items()
    )


def test_read_by_key_prunes_non_matching_files(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "PRUNE_FROM_BYTES", 0)
    source_path = str(tmp_path / "source")
    spark.range(0, 400, 1, 4).selectExpr(
        "'a' AS run", "id", "'old' AS value"
    ).write.parquet(source_path)
    with warehouse.transaction() as txn:
        txn.create(PARTITIONED_TABLE, adopt=source_path)
    write(warehouse, "patch", PARTITIONED_TABLE, ("a", 1, "new"))
    write(warehouse, "patch", PARTITIONED_TABLE, ("a", 399, "elsewhere"))

    result_df = warehouse.current().read(
        PARTITIONED_TABLE, ["a"], keys=spark.range(1, 3)
    )
    assert sorted(map(tuple, result_df.collect())) == [("a", 1, "new"), ("a", 2, "old")]
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert "source/part-00000" in plan and "source/part-00003" not in plan


def test_commit_retries_with_next_version_after_concurrent_commit(
    spark, warehouse, monkeypatch
):
    publish_text = warehouse._files.publish_text
    other_writer = Warehouse(spark, warehouse.root)

    def publish_after_concurrent_commit(location, text):
        if not other_writer.current().number:
            write(other_writer, "replace", PARTITIONED_TABLE, ("a", 1, "theirs"))
        publish_text(location, text)

    monkeypatch.setattr(
        warehouse._files, "publish_text", publish_after_concurrent_commit
    )
    write(warehouse, "replace", UNPARTITIONED_TABLE, ("a", 1, "ours"))
    assert content(other_writer, UNPARTITIONED_TABLE) + content(
        other_writer, PARTITIONED_TABLE
    ) == [("a", 1, "ours"), ("a", 1, "theirs")]


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root)
    with warehouse.transaction() as txn:
        txn.replace(UNPARTITIONED_TABLE, rows(spark, ("a", 1, "ours")))
        write(other_writer, "replace", PARTITIONED_TABLE, ("a", 1, "theirs"))
    assert content(other_writer, UNPARTITIONED_TABLE) + content(
        other_writer, PARTITIONED_TABLE
    ) == [("a", 1, "ours"), ("a", 1, "theirs")]

    with pytest.raises(
        WriteConflictError, match="plain"
    ), warehouse.transaction() as txn:
        txn.replace(UNPARTITIONED_TABLE, rows(spark, ("a", 1, "slow")))
        write(other_writer, "replace", UNPARTITIONED_TABLE, ("a", 1, "quick"))
    assert content(warehouse, UNPARTITIONED_TABLE) == [("a", 1, "quick")]


def test_cleanup_retains_recent_directories_and_those_of_other_jobs(spark, warehouse):
    write(
        Warehouse(spark, warehouse.root),
        "replace",
        UNPARTITIONED_TABLE,
        ("a", 1, "of another job"),
    )
    write(warehouse, "replace", UNPARTITIONED_TABLE, ("a", 1, "superseded"))
    write(warehouse, "replace", UNPARTITIONED_TABLE, ("a", 1, "current"))
    table_dir = Path(warehouse.root.removeprefix("file:")) / "parts" / "test" / "plain"
    other_job_dir, superseded_dir, current_dir = sorted(table_dir.iterdir())

    warehouse.sweep(grace_seconds=3600)
    assert superseded_dir.exists()
    warehouse.sweep(grace_seconds=0)
    assert sorted(table_dir.iterdir()) == [other_job_dir, current_dir]
    assert warehouse.unused_folders() == [f"file:{other_job_dir}"]


def test_scratch_tables_are_staged_in_checkpoint_dir_and_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        staged_df, row_count = scratch.stage_counted(spark.range(5))
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert row_count == 5 and staged_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not staged_file.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(conf={}, sparkContext=cluster_context), "test")
