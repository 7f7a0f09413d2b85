"""Queries that run each corpus operator on a data directory with its production settings.

The directory holds `documents`, `labels`, `benchmark`, `embeddings` and `pages` as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    xxhash64,
)

from oddsmill.llm import settings
from oddsmill.llm.decontamination import find_benchmark_matches, flag_contaminated
from oddsmill.llm.documents import read_table, text_or_empty
from oddsmill.llm.embeddings import find_near_duplicate_vectors
from oddsmill.llm.labelled import is_held_out
from oddsmill.llm.mixing import plan_mix, assign_cyclic_weights
from oddsmill.llm.quality import fit_quality, length_bucket, score_quality
from oddsmill.llm.sharding import assign_shards, build_links_by_key, stored_bytes
from oddsmill.llm.simhash import find_near_duplicate_texts
from oddsmill.llm.tokens import count_tokens
from oddsmill.llm.toxicity import fit_toxicity, score_toxicity
from oddsmill.llm.warc import read_archives, resolve_revisits, write_archives
from oddsmill.sources.scratch import new_scratch_dir, stage


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's unigram tokens. The default model is read from `TOKENIZER_DIR`."""
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], settings.TOKENIZER_FILE
    )
    token_counts_df = count_tokens(read_table(spark, data_dir, "documents"), model_file)
    return token_counts_df.select("doc_id", "n_tokens")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes per document, and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    weights = assign_cyclic_weights(docs, settings.SOURCE_WEIGHTS)
    plan = plan_mix(docs, weights, settings.BUDGET_SHARE, settings.MAX_EPOCHS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    clusters = find_near_duplicate_texts(
        docs, settings.SIMHASH_SHINGLE_WORDS, settings.SIMHASH_MAX_DISTANCE
    )
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return clusters.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id", "kept"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    text = text_or_empty()
    docs = stage(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            stored_bytes().alias("size"),
            crc32(text.cast("binary")).alias("text_crc32"),
            xxhash64(text).alias("content"),
        )
    )
    links = build_links_by_key(docs, col("content"))
    return assign_shards(docs, links, settings.NUM_SHARDS, col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its cluster representative."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), settings.COSINE_THRESHOLD
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and return each page's record metadata."""
    archive_dir = archive_dir or new_scratch_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    payload_size = length("payload").cast("long")
    records = stage(
        read_archives(spark, archive_dir)
        .withColumn("payload_bytes", payload_size)
        .drop("payload", "url")
    )
    payload_columns = ("payload_bytes", "payload_digest")
    return resolve_revisits(records, "page_id", *payload_columns).select(
        "page_id",
        *(coalesce(name, f"original.{name}").alias(name) for name in payload_columns),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and containment."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    flagged = flag_contaminated(docs, matches)
    return flagged.select("doc_id", "contaminated", "n_items", "containment")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, with its nearest labelled examples."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(settings.TOXICITY_THRESHOLD), "evidence"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    model = fit_quality(docs, labels, metadata=[length_bucket()])
    return score_quality(docs, model).select(
        *_prediction_columns(settings.QUALITY_THRESHOLD)
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), is_held_out().alias("held_out"), col("score"), predicted]
