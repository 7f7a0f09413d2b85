"""Test each stage of the corpus pipeline on a synthetic corpus with injected defects."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from oddsmill.sources.scratch import stage
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

JUNK = range(100, 160)
COPIES = range(160, 180)
LEAKS = range(180, 190)
CLEAN = range(20, 100)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 20)
    texts = {doc_id: generate_text(rng, rng.randint(60, 200)) for doc_id in CLEAN}
    texts |= {doc_id: "### ".join(generate_text(rng).split()) for doc_id in JUNK}
    texts |= {doc_id: texts[doc_id - 140].replace(". ", ".  ") for doc_id in COPIES}
    texts |= {
        doc_id: f"{generate_text(rng)} {benchmark_text} {generate_text(rng)}"
        for doc_id in LEAKS
    }
    rows = [(doc_id, text, f"source {doc_id % 3}") for doc_id, text in texts.items()]
    docs = with_colliding_columns(documents(spark, rows + make_edge_case_rows(2_000)))
    docs.write.parquet(str(corpus_dir / "documents.parquet"))

    labelled_ids = [*CLEAN[::2], *JUNK[::2]]
    labels = dict(
        doc_id=labelled_ids, quality=[int(doc_id in CLEAN) for doc_id in labelled_ids]
    )
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table(dict(item_id=[1], text=[benchmark_text])),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_takes_effect_and_filters_keep_clean_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, id_counts = docs.dtypes, {}
    for name, apply in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(apply(spark, docs, data_dir))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    def get_remaining_ids(stage_name):
        return {
            doc_id for doc_id in id_counts[stage_name] if doc_id and doc_id >= CLEAN[0]
        }

    assert get_remaining_ids("quality") == {*CLEAN, *COPIES, *LEAKS}
    assert get_remaining_ids("near_duplicates") == {*CLEAN, *LEAKS}
    assert get_remaining_ids("decontamination") == set(CLEAN)
    assert (id_counts["quality"][5], id_counts["near_duplicates"][5]) == (2, 1)
    assert id_counts["mixing"].keys() <= id_counts["decontamination"].keys()
    assert {id_counts["mixing"][doc_id] for doc_id in CLEAN} == {0, 1, 2}
    assert id_counts["sharding"] == id_counts["mixing"]

    rows = collect_rows(docs)
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(rows)
    assert_columns_preserved(rows, "size", "shard", "slot")
    assert_same_rows(corpus_pipeline.run(spark, data_dir), rows)


def test_revisions_retained_after_deduplication_share_a_shard(spark, data_dir):
    rng = random.Random(2)
    texts = [generate_text(rng, 200) for _ in range(400)]
    texts += [f"{text} {generate_text(rng, 20)}" for text in texts[:40]]
    docs = documents(spark, enumerate(texts))
    deduplicated_df = stage(corpus_pipeline.drop_near_duplicates(spark, docs, data_dir))
    rows = collect_rows(corpus_pipeline.shard(spark, deduplicated_df, data_dir))
    shards = {row["doc_id"]: row["shard"] for row in rows}
    colocated = [shards[n] == shards[n + 400] for n in range(40) if n + 400 in shards]
    assert len(colocated) > 30 and sum(colocated) > 0.8 * len(colocated)
    shard_sizes = [
        sum(row["size"] for row in rows if row["shard"] == shard) for shard in range(8)
    ]
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 8] * 8, rel=0.03)


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, data_dir, name, apply):
    assert collect_rows(apply(spark, stage(documents(spark, [])), data_dir)) == []
