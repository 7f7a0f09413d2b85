"""Helpers for building a Spark session and submitting jobs to it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark renders plan descriptions for the UI after every stage, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Response bodies and payloads reach hundreds of KB, too large for the default 4096-row batch.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # One warehouse batch generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Each streaming query start gets its own session, which would otherwise recompile the classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. The library works with any session."""
    builder = SparkSession.builder.appName("oddsmill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which determines the expected load per task."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    The last tasks of one write overlap with the other writes instead of leaving executors idle.
    All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        # Each wrapper copies the job's local properties; threads must not share a copy.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Like `run_concurrently`, but for actions that depend on each other's results.

    Yields a function that submits an action with its arguments and returns a future.
    """
    futures = []
    with ExitStack() as stack:

        def submit(action: Callable[..., Result], *args: object) -> Future[Result]:
            pool = stack.enter_context(ThreadPoolExecutor(1))
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
