"""Test word, stem and shingle hashes against the original strings."""

from __future__ import annotations

import random

import pyarrow as pa

from oddsmill.llm import batches
from oddsmill.llm.words import hash_shingles, hash_stems, hash_words, split_words
from tests.llm.corpus import make_edge_case_rows, generate_text


def test_word_hashes_are_collision_free_and_position_independent():
    texts = [text or "" for _, text, _ in make_edge_case_rows(60_000)] + [
        "x" * 200_000 + " a_b",
        "...",
    ]
    pairs = set()
    for batch in (texts, texts[::-1]):
        for text, hashes in zip(batch, hash_words(batch), strict=True):
            pairs |= set(zip(split_words(text), hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_stem_hashes_match_exactly_when_stems_are_equal():
    texts = [generate_text(random.Random(1), 30_000), "", "Über übel üb ü"]
    pairs = set()
    for text, hash_matrix in zip(texts, hash_stems(texts, (2, 4)), strict=True):
        for word, hashes in zip(split_words(text), hash_matrix.T.tolist(), strict=True):
            stems = (
                f"{word[:length]}-" if len(word) >= length else word
                for length in (2, 4)
            )
            pairs |= set(zip((word, *stems), hashes, strict=True))
    assert (
        len(pairs)
        == len({term for term, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_shingles_are_order_sensitive_and_require_enough_words():
    (hashes,) = hash_words(["A b, a B; b a"])
    shingles = hash_shingles(hashes, 2).tolist()
    assert [shingles.index(shingle) for shingle in shingles] == [0, 1, 0, 3, 1]
    assert len(hash_shingles(hashes, 6)) == 1 and len(hash_shingles(hashes, 9)) == 0
    assert hash_words([]) == []


def test_slices_are_size_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2_000)
    rng = random.Random(1)
    texts = [generate_text(rng, rng.choice([0, 30, 900])) for _ in range(60)] + [None]
    slices = [text_slice for (text_slice,) in batches.iter_slices(pa.array(texts))]
    assert [text for text_slice in slices for text in text_slice] == texts
    assert all(
        sum(len((text or "").encode()) for text in text_slice[1:]) < 2_000
        for text_slice in slices
    )
