"""Sampling and train/test splitting of labelled examples for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from oddsmill.llm.documents import hash_sample, text_or_empty
from oddsmill.operators.ranking import top_k_per_group

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% test split. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return fold.eqNullSafe(0)


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    *extra_cols: Column,
) -> DataFrame:
    """Sample up to `max_examples` rows with `doc_id`, `text`, `label`, `lot` and `extra_cols`.

    `lot` is a hash of the text, used to order and split the examples. Documents are sampled by a
    hash of their id, so the result is deterministic. Labels other than 0 and 1, labels with no
    matching document and ids with conflicting labels are dropped. Examples are deduplicated by text
    so that duplicates cannot dominate training.
    """
    label_value = col(label_col).try_cast("double")
    valid_labels = (
        labels.filter(label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_value).cast("int").alias("label"),
            F.max(label_value).alias("highest"),
        )
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = hash_sample(
        valid_labels.select("doc_id", "label"), xxhash64("doc_id"), max_examples
    )
    text = text_or_empty()
    texts = docs.select(
        "doc_id", text.alias("text"), xxhash64(text).alias("lot"), *extra_cols
    )
    examples = texts.join(broadcast(sample), "doc_id")
    deduplicated_by_id = top_k_per_group(examples, "doc_id", ["lot"], 1)
    return top_k_per_group(deduplicated_by_id, "lot", ["doc_id"], 1).drop("rank")
