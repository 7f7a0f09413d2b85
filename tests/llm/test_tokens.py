"""Test token counts against the SentencePiece and Hugging Face unigram tokenizers."""

from __future__ import annotations

import os
import random
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from oddsmill.llm import settings, tokens
from oddsmill.llm.queries import token_counts
from oddsmill.llm.tokens import UnigramCounter, count_tokens
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    with_colliding_columns,
)
from tests.support import index_by_key, collect_rows

# Piece types in a SentencePiece model file.
NORMAL, UNKNOWN, BYTE = 1, 2, 6
# Appending this protobuf field to a model file sets the model type to unigram.
UNIGRAM_TYPE = bytes([0x12, 0x02, 0x18, 0x01])


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], settings.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def count_by_library(model_file):
    model = SentencePieceProcessor(model_file=str(model_file))
    ids = [
        i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i))
    ]
    pieces = [
        ("\0unknown\0", 0.0),
        *((model.id_to_piece(i), model.get_score(i)) for i in ids),
    ]
    unigram = Unigram(pieces, unk_id=0, byte_fallback=True)
    return lambda text: len(unigram.tokenize(model.normalize(text or "")))


def build_unigram_model(scores: dict[str, float], byte_fallback: bool = False) -> bytes:
    """Serialize a unigram model as protobuf: the pieces, then the byte fallback trainer option."""
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        *((piece, score, NORMAL) for piece, score in scores.items()),
    ]
    pieces += [(f"<0x{value:02X}>", 0.0, BYTE) for value in range(256) if byte_fallback]

    def encode_field(tag: int, content: bytes) -> bytes:
        return bytes([tag, len(content)]) + content

    entries = (
        encode_field(
            0x0A,
            encode_field(0x0A, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    return b"".join(entries) + encode_field(0x12, bytes([0x98, 0x02, byte_fallback]))


def test_sample_counts_match_tokenizers_library(spark, sample_dir, count_by_library):
    actual = index_by_key(token_counts(spark, sample_dir), "doc_id")
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert len(actual) == len(docs)
    assert all(
        actual[d["doc_id"]]["n_tokens"] == count_by_library(d["text"]) for d in docs
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("across_words", [False, True])
def test_ties_and_unknown_characters_match_sentencepiece(
    byte_fallback, across_words, monkeypatch
):
    monkeypatch.setattr(tokens, "MEMO_WORDS", 20)
    rng = random.Random(2)
    for _ in range(40):
        suffix_chars = "abé▁" if across_words else "abé"
        suffixes = (rng.choices(suffix_chars, k=rng.randint(0, 3)) for _ in range(25))
        pieces = ["▁", *(rng.choice("ab▁") + "".join(suffix) for suffix in suffixes)]
        model = build_unigram_model(
            {piece: -rng.randint(1, 4) for piece in pieces}, byte_fallback
        )
        texts = [
            "".join(rng.choices("aabbé 中", k=rng.randint(0, 30))) for _ in range(60)
        ]
        expected = [
            (len(ids),)
            for ids in SentencePieceProcessor(model_proto=model).encode(texts)
        ]
        counter = UnigramCounter(model)
        assert counter.count_texts(texts) == expected and len(counter) <= 20
        assert (
            UnigramCounter(model, single_precision=True).count_texts(texts) == expected
        )


def test_single_precision_sample_counts_match_sentencepiece(
    spark, sample_dir, model_file
):
    unigram_processor = SentencePieceProcessor(
        model_proto=model_file.read_bytes() + UNIGRAM_TYPE
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(8)
    edge_case_df = documents(spark, make_edge_case_rows(2_000))
    counts_df = count_tokens(
        edge_case_df.union(docs.select(edge_case_df.columns)),
        model_file,
        single_precision=True,
    )
    for row in collect_rows(counts_df):
        assert row["n_tokens"] == len(unigram_processor.encode(row["text"] or ""))


@pytest.mark.parametrize("scale", [9.1, 700.3, 40_000.7])
def test_single_precision_breaks_near_ties_like_sentencepiece(scale):
    rng = random.Random(3)
    for _ in range(5):
        pieces = ("".join(rng.choices("ab▁", k=rng.randint(1, 4))) for _ in range(40))
        scores = {
            piece: rng.gauss(-scale * len(piece), 0.002) for piece in ("▁", *pieces)
        }
        model = build_unigram_model(scores)
        texts = ["".join(rng.choices("aaabbb é", k=15_000)) for _ in range(2)]
        expected = [
            (len(ids),)
            for ids in SentencePieceProcessor(model_proto=model).encode(texts)
        ]
        assert (
            UnigramCounter(model, single_precision=True).count_texts(texts) == expected
        )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"▁": -1, "a": -1, "bc": -2, "▁ab": -3, "c": -1, "b": -9}
    assert UnigramCounter(build_unigram_model(scores)).count_texts(["abc"]) == [(3,)]
    assert UnigramCounter(build_unigram_model(scores | {"c": -0.5})).count_texts(
        ["abc"]
    ) == [(2,)]


def test_handles_edge_case_rows(spark, model_file, count_by_library):
    input_rows = [
        *make_edge_case_rows(),
        (8, "<s> special tokens are text </s>"),
        (9, "ab" * 50_000),
    ]
    rows = collect_rows(
        count_tokens(with_colliding_columns(documents(spark, input_rows)), model_file)
    )
    assert len(rows) == len(input_rows)
    assert all(row["n_tokens"] == count_by_library(row["text"]) for row in rows)
    assert {row["n_tokens"] for row in rows if not row["text"]} == {0}
    assert_columns_preserved(rows, "n_tokens")
    assert collect_rows(count_tokens(documents(spark, []), model_file)) == []
