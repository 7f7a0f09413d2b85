"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu än ñé".split()

# Column names used by the operators themselves, plus two that require quoting.
COLLIDING_COLUMNS = (
    "key row node count size shard slot score label lot rank copies target weight quality origin "
    "n_tokens secrets evidence contaminated containment a b first leader payload digest page name "
    "tags _salt _band dotted.name back`tick"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: random.Random, word_count: int = 80) -> str:
    sentences = (
        " ".join(words(rng, 10)).capitalize() + "." for _ in range(word_count // 10)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text[, source]) rows."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3, "doc_id")


def make_edge_case_rows(long_text_words: int = 200_000) -> list[tuple]:
    """Return rows with nulls in each column, blank and very long text, and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_row = (5, generate_text(rng), "b")
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n", "a"),
        (4, generate_text(rng, long_text_words), "b"),
        duplicate_row,
        duplicate_row,
        (6, generate_text(rng), None),
        (6, generate_text(rng), "a"),
        (None, generate_text(rng), "a"),
        (None, None, None),
        (7, "İ ẞ 😀 \x00 中文 é", "é"),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        lit(f"my {name}").alias(name)
        for name in COLLIDING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def assert_columns_preserved(rows: list[dict], *overwritten: str) -> None:
    """Assert that the colliding columns are unchanged, except those overwritten by output columns."""
    assert rows
    for name in COLLIDING_COLUMNS:
        assert all(
            (row[name] == f"my {name}") != (name in overwritten) for row in rows
        ), name


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
