"""Token counting for a unigram vocabulary, using a count-only Viterbi search.

An Aho-Corasick automaton finds every piece that ends at each character. The search tracks the best
score and the piece count at each position, so it never materialises tokens or backtracks.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from heapq import merge
from math import inf
from operator import itemgetter
from pathlib import Path

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from oddsmill.llm.batches import text_udf
from oddsmill.llm.documents import with_struct_fields, text_or_empty

# SentencePiece's whitespace symbol, its penalty for an unknown character relative to the lowest
# piece score, and the magnitude above which it resets the cumulative score to zero.
SPACE_SYMBOL = "▁"
UNKNOWN_PENALTY = 10.0
MAX_FLOAT32_SUM = 100_000.0

WORD_PATTERN = re.compile(f"{SPACE_SYMBOL}*[^{SPACE_SYMBOL}]+|{SPACE_SYMBOL}+")
MEMO_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 40


def count_tokens(
    docs: DataFrame, model_file: str | Path, single_precision: bool = False
) -> DataFrame:
    """Add `n_tokens`, the number of pieces in each text's best unigram segmentation.

    `model_file` is a SentencePiece model, which is shipped to the executors. It provides the
    normalisation rules, pieces and scores, which are treated as a unigram model regardless of how
    they were trained. Ties go to the path with the longer last piece, as in unigram tokenizers.
    With byte fallback, an unknown character counts as one token per UTF-8 byte; otherwise a run of
    unknown characters is one token. Special tokens are treated as ordinary text.

    Ties depend on floating-point rounding. By default scores are summed as doubles, as in the
    `tokenizers` library. With `single_precision` they are rounded as in SentencePiece 0.2.3. A
    word's count then depends on the preceding text and cannot be cached, which is several times
    slower.

    Rows are counted independently, with no shuffle. Null and empty texts have 0 tokens.
    """
    counter = UnigramCounter(Path(model_file).read_bytes(), single_precision)
    return with_struct_fields(
        docs, text_udf(counter.count_texts, "n_tokens long")(text_or_empty())
    )


class UnigramCounter(dict):
    """A token counter that keeps a bounded cache of piece counts keyed by normalised word."""

    def __init__(self, model_proto: bytes, single_precision: bool = False):
        super().__init__()
        self.single_precision = single_precision
        self.model = processor = SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in (*reserved_checks, processor.is_byte))
        }
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.unknown_score = (
            array("f", [unknown_score])[0] if single_precision else unknown_score
        )
        self.has_bytes = any(map(processor.is_byte, piece_ids))
        # If no piece spans a word boundary, each word can be segmented independently.
        self.words_stand_alone = SPACE_SYMBOL in scores and all(
            map(WORD_PATTERN.fullmatch, scores)
        )

    def count_texts(self, texts: Sequence[str]) -> list[tuple[int]]:
        """Return the token count of each text."""
        normalised = map(self.model.normalize, texts)
        if self.single_precision:
            return [(self._search_in_singles(text),) for text in normalised]
        if not self.words_stand_alone:
            return [(self._search(text),) for text in normalised]
        return [
            (sum(map(self.__getitem__, WORD_PATTERN.findall(text))),)
            for text in normalised
        ]

    def __missing__(self, word: str) -> int:
        count = self._search(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = count
        return count

    def _search(self, text: str) -> int:
        """Return the token count of the Viterbi path through `text`.

        Matches are ordered by end position, longest first, so ties go to the longer piece.
        """
        best_scores = [0.0] + [-inf] * len(text)
        counts = [0] * len(best_scores)
        unknown_run_end = -1
        for last_index, (length, score, num_tokens) in self._matches(text):
            end = last_index + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                if not num_tokens:
                    num_tokens = unknown_run_end != last_index
                    unknown_run_end = end
                best_scores[end], counts[end] = (
                    path_score,
                    counts[end - length] + num_tokens,
                )
        return counts[-1]

    def _search_in_singles(self, text: str) -> int:
        """Run `_search` in float32, resetting the cumulative score to zero when it grows large.

        The offset subtracted at a reset position is also subtracted from every path that spans it.
        """
        best_scores, score_offsets = (
            array("f", [value]) * (len(text) + 1) for value in (-inf, 0.0)
        )
        best_scores[0], path_score = 0.0, array("f", [0.0])
        counts = [0] * len(best_scores)
        unknown_run_end = start = -1
        for last_index, (length, score, num_tokens) in self._matches(text):
            end = last_index + 1
            for position in range(start + 1, end - length + 1):
                best_scores[end] -= score_offsets[position]
            start = end - length
            path_score[0] = best_scores[start] + score
            if path_score[0] > best_scores[end]:
                if not num_tokens:
                    num_tokens = unknown_run_end != last_index
                    unknown_run_end = end
                best_scores[end], counts[end] = (
                    path_score[0],
                    counts[start] + num_tokens,
                )
            if length == 1 and abs(best_scores[end]) > MAX_FLOAT32_SUM:
                score_offsets[end], best_scores[end] = best_scores[end], 0.0
        return counts[-1]

    def _matches(self, text: str) -> Iterator[tuple]:
        """Return `(last_index, (length, score, num_tokens))` for each piece or unknown character.

        A `num_tokens` of 0 marks an unknown character; a run of these counts as one token.
        """
        matches = self.automaton.iter(text)
        if self.alphabet.issuperset(text):
            return matches
        unknown_matches = (
            (
                index,
                (1, self.unknown_score, len(char.encode()) if self.has_bytes else 0),
            )
            for index, char in enumerate(text)
            if char not in self.alphabet
        )
        return merge(matches, unknown_matches, key=itemgetter(0))
