"""Vectorised 64-bit hashing of words, stems and word shingles over batches of texts.

A word is a lowercased run of letters and digits. Punctuation and whitespace are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

WORD = re.compile(r"[^\W_]+")
# Text is hashed in chunks that fit in the CPU cache and never split a word.
TEXT_CHUNK = re.compile(r".{1,65536}[^\W_]*", re.DOTALL)

# The odd multipliers of the SplitMix64 generator.
BASE = 0x9E3779B97F4A7C15
FIRST_MIX = 0xBF58476D1CE4E5B9
SECOND_MIX = 0x94D049BB133111EB


def split_words(text: str) -> list[str]:
    """Tokenise a text into lowercase words."""
    return WORD.findall(text.lower())


def to_code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_words(texts: Sequence[str]) -> list[np.ndarray]:
    """Return the word hashes of each text, in word order."""
    return [stem_hashes[0] for stem_hashes in hash_stems(texts, ())]


def hash_stems(texts: Sequence[str], lengths: Sequence[int]) -> list[np.ndarray]:
    """Return a matrix per text with one column per word: the word's hash, then its stem hashes.

    A stem is a prefix of one of the given `lengths`, and hashes differently from a whole word with
    the same spelling. If a word is shorter than a stem length, the word's own hash is used.
    """
    lowercased = [text.lower() for text in texts]
    offsets = [np.empty(0, np.int64)]
    hashes = [np.empty((1 + len(lengths), 0), np.uint64)]
    for chunk in TEXT_CHUNK.finditer("\n".join(lowercased)):
        starts, raw_hashes = _word_polynomials(to_code_points(chunk[0]), lengths)
        offsets.append(starts + chunk.start())
        hashes.append(_mix_bits(raw_hashes))
    text_ends = np.cumsum([len(text) + 1 for text in lowercased])
    return np.hsplit(
        np.hstack(hashes), np.concatenate(offsets).searchsorted(text_ends)
    )[:-1]


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of `width` words, in order. The result is empty if there are fewer words."""
    count = max(len(word_hashes) - width + 1, 0)
    shingles = word_hashes[:count]
    for offset in range(1, width):
        shingles = shingles * np.uint64(BASE) + word_hashes[offset : offset + count]
    return shingles


def find_sorted(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of `hashes` in `sorted_hashes`, omitting any that are not found."""
    if not len(sorted_hashes):
        return np.empty(0, np.intp)
    indices = sorted_hashes.searchsorted(hashes)
    return indices[sorted_hashes.take(indices, mode="clip") == hashes]


def _word_polynomials(
    code_points: np.ndarray, lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start offsets, and word and stem polynomial hashes in `BASE` mod 2 ** 64."""
    alphabet = np.arange(code_points.max() + 1, dtype=np.uint32)
    alnum_codes = (alphabet * np.char.isalnum(alphabet.view("U1"))).take(code_points)
    boundaries = np.flatnonzero(np.diff(alnum_codes > 0, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    powers = np.full(len(code_points), BASE, np.uint64).cumprod()
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(alnum_codes * powers, out=prefix_sums[1:])
    # Divide by the power at each word's start so that its hash is independent of position.
    inverses = powers[len(code_points) - 1 - starts] * np.uint64(
        pow(BASE, -len(code_points), 1 << 64)
    )
    stem_ends = np.array([ends + 1, *(starts + length for length in lengths)])
    is_stem = stem_ends <= ends
    return (
        starts,
        (prefix_sums.take(np.minimum(stem_ends, ends)) - prefix_sums[starts]) * inverses
        + is_stem,
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(FIRST_MIX)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(SECOND_MIX)
    return values ^ (values >> np.uint64(31))
