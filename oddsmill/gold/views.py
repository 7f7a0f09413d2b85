"""Views that expose the marts under stable names to consumers that only use Spark SQL.

After each refresh, each mart's view in the warehouse database is pointed at the latest files. The
same DDL is saved as `marts.sql` in the warehouse, for sessions that do not share the catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from oddsmill.sources.files import HadoopFileSystem
from oddsmill.sources.warehouse import TOMBSTONE_COLUMN, TablePart, Version, Warehouse
from oddsmill.tables import MARTS, Table


def register_views(warehouse: Warehouse) -> None:
    """Create or replace a view over the latest version of each published mart."""
    version = warehouse.current()
    location = f"{warehouse.root}/_catalog".replace("'", "\\'")
    statements = [
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(warehouse.database)} LOCATION '{location}'"
    ]
    statements += [
        f"CREATE OR REPLACE VIEW {view_name(warehouse, mart)} AS\n{_build_view_sql(version, mart)}"
        for mart in MARTS
        if version.last_writes([mart])
    ]
    for statement in statements:
        warehouse.spark.sql(statement)
    script = "".join(f"{statement};\n" for statement in statements)
    HadoopFileSystem(warehouse.spark, warehouse.root).write_text(
        f"{warehouse.root}/marts.sql", script
    )


def view_name(warehouse: Warehouse, mart: Table) -> str:
    """Return the database-qualified name of a mart's view."""
    return f"{_quote_identifier(warehouse.database)}.{mart.name}"


def _build_view_sql(version: Version, mart: Table) -> str:
    parts = version.layouts[mart.name].parts
    columns = ", ".join(mart.columns)
    key = ", ".join(mart.key)
    base_query = f"SELECT {columns} FROM {_files(version, [part for part in parts if not part.tier])}"
    if not any(part.tier for part in parts):
        return base_query
    patch_files = _files(version, [part for part in parts if part.tier])
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {key} ORDER BY _metadata.file_path DESC)"
    )
    return (
        f"{base_query} LEFT ANTI JOIN {patch_files} USING ({key})\n"
        f"UNION ALL SELECT {columns} FROM (SELECT *, {row_number_expr} AS age FROM {patch_files})\n"
        f"WHERE age = 1 AND NOT {TOMBSTONE_COLUMN}"
    )


def _files(version: Version, parts: Sequence[TablePart]) -> str:
    parent_dir = parts[0].folder.removesuffix(parts[0].write)
    write_ids = ",".join(part.write for part in parts)
    return "parquet." + _quote_identifier(f"{version.root}/{parent_dir}{{{write_ids}}}")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
