"""Probabilistic automata learned by state merging (ALERGIA; Carrasco and Oncina, 1994).

The examples are loaded into a prefix tree whose states count their next symbols. From the root
down, a state is merged into an earlier one if their counts, and those of their descendants, could
have come from the same distribution. A fixed prefix thus stays a chain and a random body becomes
a loop.

Transitions are keyed by character class, since random text would otherwise give each example its
own branch immediately. States still count individual characters, which keeps prefixes literal.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from math import log, log2, sqrt

# Characters allowed in a credential, grouped into the classes that distinguish formats.
CHAR_CLASSES = "0123456789 abcdef ABCDEF ghijklmnopqrstuvwxyz GHIJKLMNOPQRSTUVWXYZ + / _ . = -".split()
CHAR_TO_CLASS = {
    char: class_id for class_id, chars in enumerate(CHAR_CLASSES) for char in chars
}
END_SYMBOL = ""
UNIFORM_PROBABILITY = 1 / (len(CHAR_TO_CLASS) + 1)

# A state with fewer visits has too little data to test and is merged into the most likely state.
MIN_VISITS = 5


class ProbabilisticAutomaton:
    """Assigns a likelihood to any string of characters from `CHAR_CLASSES`."""

    def __init__(self, examples: Iterable[str], significance: float = 0.01):
        states = _merge_states(
            _build_prefix_tree(examples), sqrt(log(2 / significance) / 2)
        )
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        # Unseen transitions lead to a sink state, stored last, with a uniform distribution.
        self.table = [
            {
                symbol: (
                    state.bits(symbol),
                    state_ids.get(state.next.get(CHAR_TO_CLASS.get(symbol)), -1),
                )
                for symbol in (*CHAR_TO_CLASS, END_SYMBOL)
            }
            for state in (*states, _State())
        ]

    def bits(self, text: str) -> float:
        """Return the text's code length in bits: its negative log2 probability."""
        total_bits, state_id = 0.0, 0
        for symbol in text:
            cost, state_id = self.table[state_id][symbol]
            total_bits += cost
        return total_bits + self.table[state_id][END_SYMBOL][0]


class _State:
    """A state with counts of each next character, class and `END_SYMBOL`, and its transitions."""

    def __init__(self) -> None:
        self.visits = 0
        self.seen: Counter[str | int] = Counter()
        self.next: dict[int, _State] = {}

    def bits(self, symbol: str) -> float:
        """Return a symbol's cost in bits, smoothed over its class and then over all symbols."""
        if symbol == END_SYMBOL:
            return -log2(
                (self.seen[END_SYMBOL] + UNIFORM_PROBABILITY) / (self.visits + 1)
            )
        class_id = CHAR_TO_CLASS[symbol]
        class_size = len(CHAR_CLASSES[class_id])
        class_probability = (self.seen[class_id] + class_size * UNIFORM_PROBABILITY) / (
            self.visits + 1
        )
        return -log2(
            class_probability
            * (self.seen[symbol] + 1)
            / (self.seen[class_id] + class_size)
        )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            class_id = CHAR_TO_CLASS[symbol]
            state.visits += 1
            state.seen.update((symbol, class_id))
            state = state.next.get(class_id) or state.next.setdefault(
                class_id, _State()
            )
        state.visits += 1
        state.seen[END_SYMBOL] += 1
    return root


def _merge_states(root: _State, bound_factor: float) -> list[_State]:
    """Merge compatible states, most-visited frontier state first, and return those that remain."""
    retained_states = [root]
    while frontier := [
        (parent, class_id, child)
        for parent in retained_states
        for class_id, child in parent.next.items()
        if child not in retained_states
    ]:
        parent, class_id, child = max(frontier, key=lambda edge: edge[2].visits)
        candidates = [
            state
            for state in retained_states
            if _is_compatible(state, child, bound_factor)
        ]
        if not candidates:
            retained_states.append(child)
            continue
        symbol_counts = [
            (symbol, count)
            for symbol, count in child.seen.items()
            if isinstance(symbol, str)
        ]
        target = min(
            candidates,
            key=lambda state: sum(
                count * state.bits(symbol) for symbol, count in symbol_counts
            ),
        )
        parent.next[class_id] = target
        _fold_subtree(target, child)
    return retained_states


def _is_compatible(state: _State, subtree: _State, bound_factor: float) -> bool:
    """Check that frequencies agree within Hoeffding's bound for both states and their descendants."""
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        if min(left.visits, right.visits) < MIN_VISITS:
            continue
        bound = bound_factor * sqrt(1 / left.visits + 1 / right.visits)
        for key in left.seen.keys() | right.seen.keys():
            if (
                abs(left.seen[key] / left.visits - right.seen[key] / right.visits)
                > bound
            ):
                return False
        stack += [
            (left.next[class_id], child)
            for class_id, child in right.next.items()
            if class_id in left.next
        ]
    return True


def _fold_subtree(state: _State, subtree: _State) -> None:
    """Add a subtree's counts to the states reached from `state` by the same transitions."""
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.seen.update(source.seen)
        for class_id, child in source.next.items():
            if class_id in target.next:
                stack.append((target.next[class_id], child))
            else:
                target.next[class_id] = child
