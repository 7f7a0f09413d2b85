"""Versioned Parquet tables with immutable data files and atomic multi-table commits.

Each write goes to a new directory, `parts/<layer>/<table>/write=<id>`. Each version has a small
JSON manifest in `_versions` that lists the directories of every table, and a transaction commits
by creating the next manifest. Readers therefore get snapshot isolation, and partial writes from a
failed job are never visible.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, desc, lit, rank

from oddsmill.operators.joins import (
    prune_files_by_keys,
    semi_join,
    approx_semi_join,
    hint_shuffle_if_large,
    prefilter_by_keys,
)
from oddsmill.operators.rows import union_all
from oddsmill.sources.files import HadoopFileSystem
from oddsmill.sources.scratch import NO_SUCCESS_MARKER_OPTIONS
from oddsmill.tables import Table

# Number of patches in a tier that triggers compaction into one patch of the next tier. This keeps
# write amplification low for long-running streams and never rewrites the base data.
PATCHES_PER_TIER = 8
# Marks a patch row as a delete of its key.
TOMBSTONE_COLUMN = "is_removed"
_IS_LIVE = f"{TOMBSTONE_COLUMN} IS NOT TRUE"
# Spark's directory name for both null and empty partition values; it is read back as null.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteConflictError(RuntimeError):
    """Raised when a concurrent job committed a change to the same table first."""


@dataclass(frozen=True)
class TablePart:
    """One data directory of a table: base data at tier 0, otherwise a patch that upserts by key."""

    folder: str
    write: str
    partition: str | None
    tier: int

    @property
    def moment(self) -> str:
        """The logical timestamp of the part's latest rows, as a sortable string."""
        return self.write.rpartition("-")[0]


@dataclass
class TableLayout:
    """A table's written parts, plus any adopted external data that has not been overwritten."""

    parts: list[TablePart] = field(default_factory=list)
    adopted: str | None = None
    replaced_partitions: list[str] = field(default_factory=list)


@dataclass
class Version:
    """A snapshot of all tables as of one commit, with the properties persisted by jobs."""

    spark: SparkSession
    root: str
    number: int
    layouts: dict[str, TableLayout]
    properties: dict[str, Any]

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written.

        `partitions` prunes all other partitions before file listing. `keys` holds a subset of the
        key columns: only files with matching rows are read in full, and non-matching rows are
        filtered out before patches are applied. The filter and the merge share one shuffle.
        """
        parts = self._parts(table, partitions)
        patches = [part for part in parts if part.tier]
        if keys is not None:
            matched_dfs = (
                semi_join(df, keys) for df in self._holding(table, partitions, keys)
            )
            return self._stacked(
                table,
                [_resolve_patches(table, df, patches) for df in matched_dfs],
                _IS_LIVE,
            )

        patched_partitions = {part.partition for part in patches}
        base_parts = [
            part
            for part in parts
            if part.partition in patched_partitions and not part.tier
        ]
        unpatched_parts = [
            part for part in parts if part.partition not in patched_partitions
        ]

        dfs = self._scan(table, base_parts) + self._adopted(table, partitions)
        for patch_df in self._scan(table, patches):
            dfs = [
                df.join(
                    hint_shuffle_if_large(patch_df, df), list(table.key), "left_anti"
                )
                for df in dfs
            ]
            dfs.append(_get_latest_patch_rows(table, patch_df, patches))
        return self._stacked(table, dfs + self._scan(table, unpatched_parts), _IS_LIVE)

    def revisions(
        self, table: Table, keys: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return all stored revisions of `keys`, for callers that group by key.

        The result may also include other keys. A key's current row is the one with the highest
        `revision`, unless that row is a tombstone (`is_removed`).
        """
        revision = _revision(self._parts(table, partitions))
        dfs = [
            prefilter_by_keys(df, keys).withColumn("revision", revision)
            for df in self._holding(table, partitions, keys)
        ]
        return self._stacked(table, dfs, revision="bigint", is_removed="boolean")

    def candidates(
        self,
        table: Table,
        values: DataFrame | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Return all stored rows, including superseded ones, optionally filtered by `values`.

        The filter is approximate and may return false positives. It needs no shuffle, so skewed
        values are safe. Pass the resulting keys to `read` to get the current rows.
        """
        scans = self._scan(table, self._parts(table, partitions)) + self._adopted(
            table, partitions
        )
        if values is not None:
            scans = [
                approx_semi_join(prune_files_by_keys(scan, values), values)
                for scan in scans
            ]
        return self._stacked(table, scans)

    def is_patched(self, table: Table) -> bool:
        """Return whether the table has patches, which require a shuffle to merge on read."""
        return any(part.tier for part in self._parts(table))

    def patched_since(self, table: Table, earlier_version: Version) -> DataFrame | None:
        """Return rows upserted or deleted since a version, or None if the base data changed."""
        old_layout, new_layout = (
            v.layouts.get(table.name, TableLayout()) for v in (earlier_version, self)
        )
        bases = [
            replace(layout, parts=[p for p in layout.parts if not p.tier])
            for layout in (old_layout, new_layout)
        ]
        if bases[0] != bases[1]:
            return None
        high_water_mark = max((part.moment for part in old_layout.parts), default="")
        return self._stacked(
            table,
            self._scan(
                table, [p for p in new_layout.parts if p.moment > high_water_mark]
            ),
        )

    def last_writes(self, tables: Iterable[Table]) -> dict[str | None, str]:
        """Return the latest write ID per partition across the tables, for change detection."""
        layouts = (self.layouts.get(table.name, TableLayout()) for table in tables)
        parts = sorted(
            (p for layout in layouts for p in layout.parts), key=lambda p: p.write
        )
        return {part.partition: part.write for part in parts}

    def _parts(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[TablePart]:
        parts = self.layouts.get(table.name, TableLayout()).parts
        return [
            part for part in parts if partitions is None or part.partition in partitions
        ]

    def _holding(
        self, table: Table, partitions: Collection[str] | None, keys: DataFrame
    ) -> list[DataFrame]:
        """Scan the base and patch files that may contain `keys`; return at most one DataFrame."""
        scans = self._scan(table, self._parts(table, partitions)) + self._adopted(
            table, partitions
        )
        return (
            [union_all(prune_files_by_keys(scan, keys) for scan in scans)]
            if scans
            else []
        )

    def _scan(self, table: Table, parts: Collection[TablePart]) -> list[DataFrame]:
        if not parts:
            return []
        reader = self.spark.read.schema(
            f"{table.schema}, {TOMBSTONE_COLUMN} boolean, write string"
        )
        reader = reader.option("basePath", f"{self.root}/{_get_table_dir(table)}")
        return [reader.parquet(*(f"{self.root}/{part.folder}" for part in parts))]

    def _adopted(
        self, table: Table, partitions: Collection[str] | None
    ) -> list[DataFrame]:
        layout = self.layouts.get(table.name, TableLayout())
        if not layout.adopted:
            return []
        df = self.spark.read.schema(
            f"{table.schema}, {TOMBSTONE_COLUMN} boolean"
        ).parquet(layout.adopted)
        if layout.replaced_partitions:
            df = df.filter(~col(table.partition).isin(layout.replaced_partitions))
        return [
            (
                df
                if partitions is None
                else df.filter(col(table.partition).isin(list(partitions)))
            )
        ]

    def _stacked(
        self,
        table: Table,
        dfs: list[DataFrame],
        condition: str = "true",
        **extra_types: str,
    ) -> DataFrame:
        types = {**table.types, **extra_types}
        if dfs:
            return union_all(dfs).filter(condition).selectExpr(*types)
        null_exprs = (
            f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in types.items()
        )
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)


@dataclass
class Transaction(Version):
    """An uncommitted version. It reads its own writes, which stay invisible to other readers.

    Different tables may be written from different threads. Each write returns the written rows,
    read back from storage.
    """

    files: HadoopFileSystem
    written: list[TablePart] = field(default_factory=list)
    serials: Iterator[int] = field(default_factory=count)

    def create(self, table: Table, adopt: str | None = None) -> None:
        """Create the table if it does not exist, either empty or over read-only Parquet data."""
        if table.name not in self.layouts:
            adopted_path = (
                HadoopFileSystem(self.spark, adopt).absolute(adopt) if adopt else None
            )
            self.layouts[table.name] = TableLayout(adopted=adopted_path)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows. Their keys must not already exist in the table."""
        return self._add(table, self._write(table, rows))

    def replace(
        self, table: Table, rows: DataFrame, partitions: Iterable[str] = ()
    ) -> DataFrame:
        """Overwrite the table or, if partitioned, `partitions` and the partitions in `rows`."""
        parts = self._write(table, rows)
        if table.partition:
            self.drop_partitions(
                table, {*partitions, *(part.partition for part in parts)}
            )
        else:
            self.clear(table)
        return self._add(table, parts)

    def patch(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert rows by key. The cost scales with the size of `rows`, not of the table.

        Rows with `is_removed` set to true are tombstones and delete their key instead.
        """
        self._merge_full_tiers(table)
        layout = self._layout(table)
        existing_partitions = {part.partition for part in layout.parts}
        parts = [
            replace(
                part,
                tier=int(part.partition in existing_partitions or bool(layout.adopted)),
            )
            for part in self._write(table, rows)
        ]
        return self._add(table, parts)

    def compact(self, table: Table) -> None:
        """Merge patches into the base data of their partitions, so reads avoid a join."""
        patched_partitions = {
            part.partition for part in self._parts(table) if part.tier
        }
        if patched_partitions:
            self.replace(
                table,
                self.read(table, patched_partitions if table.partition else None),
                patched_partitions,
            )

    def clear(self, table: Table) -> None:
        """Truncate the table. This is a metadata-only operation."""
        self.layouts[table.name] = TableLayout()

    def drop_partitions(self, table: Table, partitions: Collection[str]) -> None:
        """Drop partitions from the table. This is a metadata-only operation."""
        layout = self._layout(table)
        layout.parts = [
            part for part in layout.parts if part.partition not in partitions
        ]
        if layout.adopted:
            layout.replaced_partitions = sorted(
                {*layout.replaced_partitions, *partitions}
            )

    def partitions(self, table: Table) -> list[str]:
        """Return the sorted partition values of the table's written parts."""
        return sorted({part.partition for part in self._layout(table).parts})

    def _layout(self, table: Table) -> TableLayout:
        return self.layouts.setdefault(table.name, TableLayout())

    def _add(self, table: Table, parts: list[TablePart]) -> DataFrame:
        self._layout(table).parts.extend(parts)
        self.written.extend(parts)
        return self._stacked(table, self._scan(table, parts), _IS_LIVE)

    def _merge_full_tiers(self, table: Table) -> None:
        layout = self._layout(table)
        for tier in count(1):
            tier_parts = [part for part in layout.parts if part.tier == tier]
            if len({part.write for part in tier_parts}) < PATCHES_PER_TIER:
                return
            latest_df = _get_latest_patch_rows(
                table, *self._scan(table, tier_parts), tier_parts
            )
            merged_parts = self._write(
                table, latest_df, moment=max(part.moment for part in tier_parts)
            )
            layout.parts = [part for part in layout.parts if part.tier != tier]
            self._add(table, [replace(part, tier=tier + 1) for part in merged_parts])

    def _write(
        self, table: Table, rows: DataFrame, moment: str | None = None
    ) -> list[TablePart]:
        moment = moment or f"{self.number:010d}-{next(self.serials):06d}"
        write_id = f"{moment}-{uuid4().hex[:12]}"
        write_dir = f"{_get_table_dir(table)}/write={write_id}"
        select_exprs = [
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in table.types.items()
        ]
        select_exprs.append(
            f"{TOMBSTONE_COLUMN if TOMBSTONE_COLUMN in rows.columns else 'false'} IS TRUE AS {TOMBSTONE_COLUMN}"
        )
        writer = rows.selectExpr(*select_exprs).write.options(
            **NO_SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(f"{self.root}/{write_dir}", partitionBy=table.partition)
        if not table.partition:
            return [TablePart(write_dir, write_id, None, 0)]
        partition_dirs = self.files.names(
            f"{self.root}/{write_dir}/{table.partition}=*"
        )
        if f"{table.partition}={_HIVE_DEFAULT_PARTITION}" in partition_dirs:
            raise ValueError(
                f"{table.name} cannot hold rows without a {table.partition}"
            )
        return [
            TablePart(f"{write_dir}/{d}", write_id, unquote(d.partition("=")[2]), 0)
            for d in partition_dirs
        ]


class Warehouse:
    """Versioned tables under one root directory. Each table supports one writer job at a time.

    Marts are exposed to SQL in the catalog database `database`, named after the root by default.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.absolute(root)
        self.database = database or re.sub(
            r"[^a-z0-9]", "_", self.root.rpartition("/")[2].lower()
        )
        self._own_parts: set[TablePart] = set()
        self._retired_at: dict[TablePart, float] = {}

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""
        name = self._files.last_name(f"{self.root}/_versions/*.json")
        return self._load(name) if name else Version(self.spark, self.root, 0, {}, {})

    def earlier(self, number: int, tables: Iterable[Table]) -> Version | None:
        """Return a committed version, or None if its manifest or data for `tables` was deleted."""
        name = f"{number:010d}.json"
        if not self._files.exists(f"{self.root}/_versions/{name}"):
            return None
        version = self._load(name)
        parts = (
            p
            for table in tables
            for p in version.layouts.get(table.name, TableLayout()).parts
        )
        all_parts_exist = all(
            self._files.exists(f"{self.root}/{part.folder}") for part in parts
        )
        return version if all_parts_exist else None

    def read(self, table: Table) -> DataFrame:
        """Read the table at the latest committed version."""
        return self.current().read(table)

    def register_views(self, tables: Iterable[Table]) -> None:
        """Register the latest version of each table as a temporary view of the same name."""
        version = self.current()
        for table in tables:
            version.read(table).createOrReplaceTempView(table.name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the `with` block atomically, or none if the block raises."""
        base = self.current()
        base_state = deepcopy((base.layouts, base.properties))
        txn = Transaction(
            self.spark, self.root, base.number + 1, *base_state, self._files
        )
        yield txn
        if (txn.layouts, txn.properties) != (base.layouts, base.properties):
            self._publish(base, txn)

    def sweep(self, grace_seconds: float) -> None:
        """Delete directories that this instance wrote and superseded at least `grace_seconds` ago.

        Adopted data and directories written by other jobs are never deleted.
        """
        for part, retired_at in list(self._retired_at.items()):
            if time.monotonic() - retired_at >= grace_seconds:
                self._files.system.delete(
                    self._files.path(f"{self.root}/{part.folder}"), True
                )
                del self._retired_at[part]

    def unused_folders(self) -> list[str]:
        """List write directories that the latest version does not reference, without deleting them.

        They are safe to delete once no job is writing and no reader is on an older version.
        """
        layouts = self.current().layouts.values()
        referenced_writes = {part.write for layout in layouts for part in layout.parts}
        write_dirs = self._files.locations(f"{self.root}/parts/*/*/write=*")
        return [
            path
            for path in write_dirs
            if path.rpartition("=")[2] not in referenced_writes
        ]

    def _load(self, name: str) -> Version:
        manifest = json.loads(self._files.read_text(f"{self.root}/_versions/{name}"))
        layouts = {
            table: TableLayout(
                **{**layout, "parts": [TablePart(**part) for part in layout["parts"]]}
            )
            for table, layout in manifest["tables"].items()
        }
        return Version(
            self.spark, self.root, manifest["number"], layouts, manifest["properties"]
        )

    def _publish(self, base: Version, txn: Transaction) -> None:
        latest = self.current()
        layouts = _three_way_merge(base.layouts, txn.layouts, latest.layouts)
        manifest = {
            "number": latest.number + 1,
            "tables": {name: asdict(layout) for name, layout in layouts.items()},
            "properties": _three_way_merge(
                base.properties, txn.properties, latest.properties
            ),
        }
        manifest_path = f"{self.root}/_versions/{latest.number + 1:010d}.json"
        try:
            self._files.publish_text(manifest_path, json.dumps(manifest, indent=1))
        except FileExistsError:
            if self.current().number == latest.number:
                raise
            return self._publish(base, txn)

        self._own_parts.update(txn.written)
        superseded_parts = self._own_parts - {
            part for layout in layouts.values() for part in layout.parts
        }
        self._own_parts -= superseded_parts
        self._retired_at |= dict.fromkeys(superseded_parts, time.monotonic())


def _get_table_dir(table: Table) -> str:
    return f"parts/{table.layer}/{table.name}"


def _get_latest_patch_rows(
    table: Table, rows: DataFrame, patches: Iterable[TablePart]
) -> DataFrame:
    """Return the latest row per key across the patches. Keys must be unique within each patch."""
    if len({part.write for part in patches}) == 1:
        return rows
    row_number = F.row_number().over(
        Window.partitionBy(*table.key).orderBy(desc("write"))
    )
    return rows.withColumn("_age", row_number).filter("_age = 1").drop("_age")


def _revision(parts: Iterable[TablePart]) -> Column:
    """Return a column with each row's patch number (1 is the oldest), or 0 for base rows."""
    write_ids = sorted({part.write for part in parts if part.tier})
    position = array_position(lit(write_ids), col("write")) if write_ids else lit(None)
    return coalesce(position, lit(0)).cast("bigint")


def _resolve_patches(
    table: Table, rows: DataFrame, patches: Collection[TablePart]
) -> DataFrame:
    """Return the base and patch rows that are not superseded by a later patch.

    To match join semantics, a base row with a null key column is never superseded.
    """
    if not patches:
        return rows
    window = Window.partitionBy(*table.key).orderBy(desc("_revision"))
    ranked_df = rows.withColumn("_revision", _revision(patches)).withColumns(
        dict(_rank=rank().over(window), _age=F.row_number().over(window))
    )
    is_unpatched = " OR ".join(
        ["_rank = 1", *(f"{name} IS NULL" for name in table.key)]
    )
    is_latest = "_age = 1" if len({part.write for part in patches}) > 1 else "true"
    return ranked_df.filter(f"if(_revision = 0, {is_unpatched}, {is_latest})")


def _three_way_merge(base: dict, ours: dict, theirs: dict) -> dict:
    """Apply our changes since `base` to `theirs`, raising if both changed the same entry."""
    changed = {name: value for name, value in ours.items() if value != base.get(name)}
    conflicts = [name for name in changed if theirs.get(name) != base.get(name)]
    if conflicts:
        raise WriteConflictError(
            f"another job changed {', '.join(conflicts)}; run this one again"
        )
    return theirs | changed
