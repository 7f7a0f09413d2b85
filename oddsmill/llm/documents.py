"""Helpers for reading a corpus and passing its rows through operators without column collisions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, inline, isnull, lit, struct, xxhash64

# All fields are nullable to match the schema read back from Parquet. Otherwise a join would cast
# the key and trigger another shuffle.
DOCUMENT_KEY_SCHEMA = "struct<unnamed: boolean, doc_id: long, content: long>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` under `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a composite key that distinguishes documents even with duplicate or null ids.

    Keys sort by id, nulls last.
    """
    key = struct(isnull("doc_id"), "doc_id", xxhash64(text_or_empty(), *extra_cols))
    return key.cast(DOCUMENT_KEY_SCHEMA).alias("key")


def pack_row(docs: DataFrame, without: Collection[str] = ()) -> Column:
    """Pack the columns of `docs` into a `row` struct to avoid collisions with temporary columns."""
    escaped = (
        name.replace("`", "``") for name in docs.columns if name.lower() not in without
    )
    return struct(*(f"`{name}`" for name in escaped)).alias("row")


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. It is evaluated once, even with a downstream filter."""
    fields = inline(array(struct_col))
    field_names = docs.select(fields).columns
    return docs.select(pack_row(docs, field_names), fields).select(
        "row.*", *field_names
    )


def lookup_documents(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Join each `key` in `keys_df` to one matching document, packed as `row`."""
    return docs.select(key, pack_row(docs)).dropDuplicates(["key"]).join(keys_df, "key")


def hash_sample(df: DataFrame, hash_col: Column, sample_size: int) -> DataFrame:
    """Return up to `sample_size` rows with the smallest values of the 64-bit `hash_col`.

    Rows are pre-filtered to about twice the sample size so that each task does not emit a full
    sample.
    """
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    if fraction < 1:
        df = df.filter(hash_col < int((2 * fraction - 1) * 2**63))
    return df.orderBy(hash_col).limit(sample_size)
