"""Fuzzy term matching by intersecting Levenshtein automata with a trie of the lexicon.

Each state of the intersection is the set of (trie node, edit count) pairs reachable from the input
read so far. States and transitions are built lazily and cached, and all words in a slab advance
through them in lockstep. Matching stops early for a word that exceeds every term's edit budget.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

MAX_EDITS = 2
NO_MATCH = -1
# A term ending in this wildcard is a stem and matches any suffix.
STEM_WILDCARD = "*"
_ANY_SUFFIX = -1
_DEAD, _START = 0, 1
Position = tuple[int, int]


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance, which is lower for short terms to avoid false positives."""
    return min(len(term.removesuffix(STEM_WILDCARD)) // 4, MAX_EDITS)


class FuzzyLexicon:
    """A lexicon of distinct terms, each matching words within its ``allowed_edits`` distance."""

    def __init__(self, terms: Sequence[str]):
        # Symbol 0 represents every character outside the alphabet, and is also the table's last entry.
        alphabet = sorted({ord(letter) for term in terms for letter in term})
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int64)
        self._symbols[alphabet] = range(1, len(alphabet) + 1)
        self._symbol_count = len(alphabet) + 1

        self._children: list[dict[int, int]] = [{}]
        self._budgets = [MAX_EDITS]
        self._terms: dict[int, tuple[int, int]] = {}
        self._endings: set[int] = set()
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)

        self._moves: dict[tuple[Position, int], set[Position]] = {}
        self._transitions: dict[int, int] = {}
        self._numbers: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._accepted: list[tuple[int, int]] = []
        self._state(set())
        self._state(self._skipping(0, 0))

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Match the words ``code_points[start:end]`` against the lexicon.

        Returns three rows: the word index, term index and edit distance of each match. A word
        matches its closest term, with ties broken by term order.
        """
        symbols = self._symbols.take(code_points, mode="clip")
        word_ids = np.arange(len(starts))
        cursors = starts
        states = np.full(len(starts), _START)
        last_states = np.full(len(starts), _DEAD)
        while len(word_ids):
            inverse, uniques = pd.factorize(
                states * self._symbol_count + symbols[cursors]
            )
            states = np.array(list(map(self._follow, uniques.tolist())))[inverse]
            cursors = cursors + 1
            # A live state only loops to itself at a stem's wildcard, and does so for any character.
            undecided = (states != _DEAD) & (states != last_states[word_ids])
            last_states[word_ids] = states
            active = np.flatnonzero(undecided & (cursors < ends[word_ids]))
            word_ids = word_ids[active]
            cursors = cursors[active]
            states = states[active]
        candidates = np.flatnonzero(last_states != _DEAD)
        inverse, uniques = pd.factorize(last_states[candidates])
        accepted = np.array([self._accepted[state] for state in uniques], np.int64)
        edits, term_ids = accepted.reshape(-1, 2)[inverse].T
        return np.array([candidates, term_ids, edits])[:, term_ids != NO_MATCH]

    def _insert(self, term_id: int, term: str) -> None:
        node, is_stem = 0, term.endswith(STEM_WILDCARD)
        symbols = self._symbols[
            list(map(ord, term.removesuffix(STEM_WILDCARD)))
        ].tolist()
        for symbol in symbols + [_ANY_SUFFIX] * is_stem:
            if symbol not in self._children[node]:
                self._children[node][symbol] = len(self._children)
                self._children.append({})
                self._budgets.append(0)
            node = self._children[node][symbol]
            self._budgets[node] = max(self._budgets[node], allowed_edits(term))
        self._terms[node] = term_id, allowed_edits(term)
        if is_stem:
            self._endings.add(node)

    def _skipping(self, node: int, edits: int) -> set[Position]:
        """Return a position and those reachable by deletions (its epsilon closure), within budget."""
        if edits > self._budgets[node]:
            return set()
        branches = self._children[node].items()
        reachable = (
            self._skipping(child, edits + (edge != _ANY_SUFFIX))
            for edge, child in branches
        )
        return {(node, edits)}.union(*reachable)

    def _move(self, position: Position, symbol: int) -> set[Position]:
        """Return the positions reached by reading ``symbol`` as an insertion, match or substitution."""
        if (position, symbol) not in self._moves:
            node, edits = position
            branches = self._children[node].items()
            child_positions = (
                self._skipping(child, edits + (edge != symbol))
                for edge, child in branches
            )
            insertion_positions = self._skipping(
                node, edits + (node not in self._endings)
            )
            self._moves[position, symbol] = insertion_positions.union(*child_positions)
        return self._moves[position, symbol]

    def _follow(self, key: int) -> int:
        if key not in self._transitions:
            state, symbol = divmod(key, self._symbol_count)
            moves = (self._move(position, symbol) for position in self._states[state])
            self._transitions[key] = self._state(set().union(*moves))
        return self._transitions[key]

    def _state(self, positions: set[Position]) -> int:
        best_positions = frozenset(dict(sorted(positions, reverse=True)).items())
        if best_positions not in self._numbers:
            self._numbers[best_positions] = len(self._states)
            self._states.append(best_positions)
            terminals = (
                (edits, *self._terms[node])
                for node, edits in best_positions
                if node in self._terms
            )
            matches = (
                (edits, term_id)
                for edits, term_id, max_edits in terminals
                if edits <= max_edits
            )
            self._accepted.append(min(matches, default=(0, NO_MATCH)))
        return self._numbers[best_positions]
