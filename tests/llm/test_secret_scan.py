"""Secret scans. Every credential in here is made up for the tests."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oddsmill.llm.automata import ProbabilisticAutomaton
from tests.llm.corpus import documents

HEX = "0123456789abcdef"
LETTERS_AND_DIGITS = string.ascii_letters + string.digits


def random_token(rng, alphabet, length, prefix=""):
    return prefix + "".join(rng.choices(alphabet, k=length))


def reference_spans(text):
    keyword_pattern = "".join(
        f"[{char}{char.upper()}]" if char.isalpha() else char
        for char in "(password|passwd|secret|token|api_?key)"
    )
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_state_merging_preserves_prefix_and_collapses_random_body():
    rng = random.Random(2)
    automaton = ProbabilisticAutomaton(
        random_token(rng, LETTERS_AND_DIGITS, 30, "zq_test_") for _ in range(300)
    )
    assert 8 <= len(automaton.table) < 45
    for state in automaton.table:
        assert sum(2**-bits for bits, _ in state.values()) == pytest.approx(1)
    body = random_token(rng, LETTERS_AND_DIGITS, 30)
    assert (
        automaton.bits(f"zq_test_{body}")
        < 30 * 6 + 15
        < automaton.bits(f"qz_tset_{body}")
    )
