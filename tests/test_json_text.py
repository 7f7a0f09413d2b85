"""Fuzz tests comparing strict, precision-preserving JSON parsing with Python's json module."""

from __future__ import annotations

import json
import random

from pyspark.sql.functions import col, lit

from oddsmill import tables
from oddsmill.functions import json_text
from oddsmill.ingest.responses import decode
from tests.story import FIRST, response
from tests.support import create_table_df, collect_rows, create_df_from_columns

# Seed documents for fuzzing. Both the documents and their mutations are synthetic.
DOCUMENTS = [
    '{"id": 1, "a": [1.50, "x\\"y", {"b": -0.0}], "slug": "é", "c": null, "d": true, "e": 1e5}',
    '[{"id":"7","slug":1.10},2.0,"1.0",[]]',
    '["Yes", "No"]',
]
INVALID = object()


def make_corrupted_json(rng: random.Random) -> str:
    chars = list(rng.choice(DOCUMENTS))
    for _ in range(rng.randint(1, 2)):
        index = rng.randrange(len(chars))
        chars[index : index + rng.randint(0, 1)] = rng.choice(
            [*'"\\,:{}[]01.e-+ \t\nx', ""]
        )
    return "".join(chars)


def parse_json_with_raw_numbers(text: str | None) -> object:
    try:
        return json.loads(
            text or "", parse_int=lambda d: (d,), parse_float=lambda d: (d,)
        )
    except ValueError:
        return INVALID


def test_spark_parsing_matches_python_parser(spark):
    json_text.allow_duplicate_keys(spark)
    rng, text_col = random.Random(1), col("text")
    parsed_df = create_df_from_columns(
        spark, text=[make_corrupted_json(rng) for _ in range(4_000)]
    ).select(
        text_col,
        json_text.to_json_text(
            json_text.parse_document(text_col, "variant")["value"]
        ).alias("rendered"),
        json_text.extract_object_fields(
            text_col, {"id": "string"}, lambda _: lit(False)
        ).alias("fields"),
        json_text.array_texts(text_col).alias("elements"),
    )
    for row in collect_rows(parsed_df):
        expected = parse_json_with_raw_numbers(row["text"])
        assert parse_json_with_raw_numbers(row["rendered"]) == expected, row
        assert (row["fields"] is not None) == isinstance(expected, dict), row
        assert (row["elements"] is not None) == isinstance(expected, list), row


def test_decodes_body_exceeding_fast_parser_limits(spark):
    body = json.dumps(
        [dict(id=1, description="x" * 20_000_001), dict(id=2, extra=10**1_200)]
    )
    rows = [
        response(1, FIRST, "/events", body),
        response(2, FIRST, "/events", body[-2_000:]),
    ]
    decoded_df = decode(create_table_df(spark, tables.API_RESPONSES, rows)).orderBy(
        "response_id"
    )
    outcomes = [
        tuple(row) for row in decoded_df.select("outcome", "document_ids").collect()
    ]
    assert outcomes == [("ok", ["1", "2"]), ("unknown", None)]
