"""Test the document helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql.functions import lit, xxhash64

from oddsmill.llm.documents import document_key, hash_sample, lookup_documents
from oddsmill.llm.mixing import apply_mix
from oddsmill.sources.scratch import stage
from tests.llm.corpus import documents, make_edge_case_rows


def test_hash_sample_matches_full_sort(spark):
    df = spark.range(5_000)
    sample_hash = xxhash64("id")
    assert hash_sample(df, sample_hash, 40).collect() == df.orderBy(sample_hash).take(
        40
    )


def test_document_lookup_shuffles_text_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = stage(documents(session, make_edge_case_rows(100)))
    key = document_key("source")
    keys_df = stage(docs.select(key, lit(2).alias("copies")).distinct())
    for copies, result_df in [
        (1, lookup_documents(docs, key, keys_df)),
        (2, apply_mix(docs, keys_df)),
    ]:
        assert (
            result_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 2
        )
        assert result_df.count() == copies * docs.distinct().count()
