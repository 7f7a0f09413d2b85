"""Registry of the built-in queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

PACKAGES = "plans ingest bronze silver quality gold monitoring history models streaming".split()

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the `queries` modules' public functions by name. Each takes `(spark, data_dir)`."""
    modules = (
        import_module(f"{__package__}.{package}.queries") for package in PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def find_sql_files() -> dict[str, Path]:
    """Return the files in each package's `sql` directory, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_reference_sql(name: str) -> str:
    """Build a DuckDB statement over the input tables that returns the same rows as query `name`.

    The SQL is written for clarity on small data, and the tests compare the Spark jobs against it.
    A file's `-- uses:` directive lists its dependencies, which are prepended as CTEs.
    """
    sql_files = find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
