"""Build a sharded training corpus from raw documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing `labels`
and `benchmark`, and processes the full output of the previous stage. Every stage treats null text
as empty, never truncates text, passes extra columns through and returns no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from oddsmill.llm import decontamination, mixing, quality, settings, sharding, simhash
from oddsmill.llm.documents import read_table
from oddsmill.llm.labelled import is_held_out
from oddsmill.session import build_session
from oddsmill.sources.scratch import ScratchSpace, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all of them if there are no labels.

    Duplicate rows are kept or dropped together, and rows with a null id are scored like any other.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = quality.fit_quality(docs, labels, metadata=[quality.length_bucket()])
    return quality.filter_by_quality(docs, model, settings.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        docs, settings.SIMHASH_SHINGLE_WORDS, settings.SIMHASH_MAX_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item, regardless of its id."""
    matches = decontamination.find_benchmark_matches(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Rows appear 0, 1 or 2 times."""
    weights = mixing.assign_cyclic_weights(docs, settings.SOURCE_WEIGHTS)
    plan = mixing.plan_mix(docs, weights, settings.BUDGET_SHARE, settings.MAX_EPOCHS)
    return mixing.apply_mix(docs, plan)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, replacing any existing columns with those names.

    Shards are balanced by byte size, and rows repeated by upsampling go to the same shard. Near
    duplicates are already removed, so the links group the remaining related documents: revisions
    and excerpts that share passages. This reduces overlap between a held-out shard and the rest.
    """
    links = sharding.build_links_by_key(
        docs, sharding.passage_minhash(settings.PASSAGE_WORDS)
    )
    return sharding.assign_shards(docs, links, settings.NUM_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    *upstream_stages, (_, final_stage_fn) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage_fn in upstream_stages:
            docs = scratch.stage(stage_fn(spark, docs, sf_dir))
        return stage(final_stage_fn(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = argparse.ArgumentParser(
        description="Turn documents into a sharded training corpus."
    )
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(run(build_session(), args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
