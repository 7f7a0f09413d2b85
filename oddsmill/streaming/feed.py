"""File-based streaming source for landing directories, and replay of stored tables as streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import TypeVar
from urllib.parse import unquote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from oddsmill.operators.rows import estimated_bytes
from oddsmill.quality.gate import QualityError
from oddsmill.session import get_shuffle_partitions
from oddsmill.sources.folders import LANDING_OPTIONS, get_table_path
from oddsmill.sources.scratch import new_scratch_dir
from oddsmill.sources.warehouse import Warehouse
from oddsmill.tables import Table

Result = TypeVar("Result")

# State may never expire, so use the disk-backed RocksDB store unless the session overrides it.
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}

# Retention period for superseded table versions, so that in-flight readers can finish.
READER_GRACE_SECONDS = 6 * 3600
DEDUPLICATION_SALT_BUCKETS = 256
BYTES_PER_STATE_PARTITION = 1 << 20
BYTES_PER_BATCH = 256 << 30
BYTES_PER_FILE = 128 << 20
MIN_REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Feed:
    """A streaming job's landing directory (or one per table) and checkpoint location.

    Each micro-batch reads up to `bytes_per_batch` from each directory, or `files_per_batch` if set.
    With an `interval`, such as "15 minutes", the job runs on a processing-time trigger until its
    query is stopped. `more_to_come` indicates that the fetch is still in progress, so the job skips
    end-of-input steps such as marking events as missing. `state_partitions` is fixed when the job
    first starts and defaults to the session's number of shuffle partitions.
    """

    spark: SparkSession
    landing: str | Mapping[Table, str]
    checkpoint: str
    bytes_per_batch: int = BYTES_PER_BATCH
    files_per_batch: int | None = None
    state_partitions: int | None = None
    file_format: str = "parquet"
    file_names: str = "*"
    more_to_come: bool = False
    interval: str | None = None

    def read(self, table: Table) -> DataFrame:
        """Read the table's landing files as a streaming DataFrame, regardless of file age."""
        rate_limit = dict(maxBytesPerTrigger=self.bytes_per_batch)
        if self.files_per_batch:
            rate_limit = dict(maxFilesPerTrigger=self.files_per_batch)
        reader = self.spark.readStream.schema(table.schema).options(
            **LANDING_OPTIONS,
            **rate_limit,
            maxFileAge="36500d",
            pathGlobFilter=self.file_names,
        )
        path = self.landing if isinstance(self.landing, str) else self.landing[table]
        return reader.load(path, self.file_format)

    def drain(self, writer: DataStreamWriter) -> None:
        """Run a streaming query from its checkpoint until it consumes all input or is stopped."""
        settings = {
            k: self.spark.conf.get(k, None) or v
            for k, v in _ROCKSDB_STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            dict(processingTime=self.interval)
            if self.interval
            else dict(availableNow=True)
        )
        with _override_settings(self.spark, settings):
            query = writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def drain_into(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        write_batch: Callable[[Warehouse, DataFrame], None],
    ) -> None:
        """Stream `df` into a warehouse, re-raising any `QualityError` from `write_batch` unwrapped."""
        quality_errors: list[QualityError] = []

        def process_batch(batch_df: DataFrame, _: int) -> None:
            try:
                write_batch(warehouse, batch_df)
            except QualityError as error:
                quality_errors.append(error)
                raise
            warehouse.sweep(READER_GRACE_SECONDS)

        try:
            self.drain(df.writeStream.foreachBatch(process_batch))
        except StreamingQueryException:
            if quality_errors:
                raise quality_errors[0] from None
            raise


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, which a streaming query copies when it starts."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row seen for each key, with state that persists across restarts.

    Streaming deduplication shuffles all rows of a key to one task. To limit skew, a salted first
    pass spreads a hot key's rows across buckets, so that task receives only one row per bucket.
    """
    salted_df = df.withColumn(
        "_lane", spark_partition_id() % DEDUPLICATION_SALT_BUCKETS
    )
    return (
        salted_df.dropDuplicates([*key, "_lane"])
        .drop("_lane")
        .dropDuplicates(list(key))
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    job: Callable[[Feed], Result],
) -> Result:
    """Replay stored tables through a streaming job, in several micro-batches and with a restart.

    Use this to backfill a stream or validate it against its batch counterpart. The job processes
    one file of each table, then restarts from its checkpoint for the rest. Tables are read in
    place, except that those with too few files are first hash-partitioned on their first column.
    """
    scratch_dir = new_scratch_dir(spark, "replay")
    landing_paths = {}
    first_files = []
    max_table_bytes = 1
    for table in tables:
        read_parquet = (
            spark.read.schema(table.schema).options(**LANDING_OPTIONS).parquet
        )
        landing_paths[table] = get_table_path(data_dir, table)
        df = read_parquet(landing_paths[table])
        if len(df._jdf.inputFiles()) < MIN_REPLAY_BATCHES:
            landing_paths[table] = get_table_path(scratch_dir, table)
            num_files = max(MIN_REPLAY_BATCHES, estimated_bytes(df) // BYTES_PER_FILE)
            df.repartition(num_files, df.columns[0]).write.parquet(landing_paths[table])
            df = read_parquet(landing_paths[table])
        first_files.append(unquote(df._jdf.inputFiles()[0].rpartition("/")[2]))
        max_table_bytes = max(max_table_bytes, estimated_bytes(df))

    feed = Feed(
        spark,
        landing_paths,
        f"{scratch_dir}/progress",
        bytes_per_batch=min(BYTES_PER_BATCH, max_table_bytes // MIN_REPLAY_BATCHES + 1),
        state_partitions=min(
            max_table_bytes // BYTES_PER_STATE_PARTITION + 2,
            get_shuffle_partitions(spark),
        ),
    )
    job(replace(feed, file_names=f"{{{','.join(first_files)}}}", more_to_come=True))
    return job(feed)
