"""Staging of intermediate DataFrames in the cluster's shared checkpoint directory.

Staging writes a DataFrame to Parquet and reads it back. The result is computed once regardless of
how many jobs use it, survives executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from oddsmill.sources.files import HadoopFileSystem

# Skip the `_SUCCESS` marker to save a storage call when the writer itself signals completion.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="oddsmill-", ignore_cleanup_errors=True)


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """An unused folder under `spark.checkpoint.dir`. Only local mode may leave that unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{_get_local_temp_dir().name}"
    return f"{root.rstrip('/')}/oddsmill-{purpose}-{uuid4().hex}"


def _write_and_read(spark: SparkSession, frame: DataFrame, path: str) -> DataFrame:
    frame.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def stage(frame: DataFrame) -> DataFrame:
    """Stage a DataFrame that a lazy result depends on. The files are kept after the call."""
    spark = frame.sparkSession
    return _write_and_read(spark, frame, new_scratch_dir(spark, "stage"))


class ScratchSpace:
    """Context manager that stages DataFrames in a new directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_dir(spark, "scratch")
        self._files = HadoopFileSystem(spark, self._folder)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.system.delete(self._files.path(self._folder), True)

    def stage(self, frame: DataFrame) -> DataFrame:
        """Write the DataFrame to the scratch directory and read it back."""
        return _write_and_read(self._spark, frame, f"{self._folder}/{uuid4().hex}")

    def stage_measured(
        self, frame: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Stage the DataFrame and compute aggregate metrics in the same pass."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return self.stage(frame.observe(observation, *metric_columns)), observation.get

    def stage_counted(self, frame: DataFrame) -> tuple[DataFrame, int]:
        """Stage the DataFrame and count its rows in the same pass."""
        staged_df, metrics = self.stage_measured(frame, rows=count("*"))
        return staged_df, metrics["rows"]
