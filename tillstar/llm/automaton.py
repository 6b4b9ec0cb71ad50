"""Fuzzy matching of words against a lexicon within a bounded edit distance.

A Levenshtein automaton is intersected with the lexicon's trie instead of being run on a single word (Schulz and Mihov,
2002). Each state is the set of trie nodes reachable from the input so far, with the minimum edit count for each.
State IDs are assigned lazily, building a transition table that advances all words of a text in one vectorised step.

An edit is an insertion, deletion, substitution or adjacent transposition. Repeating a letter has no cost.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import regex

#: Matches a word. Compatible with both Java regex syntax and the ``regex`` module.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
#: Characters that can either end a word or mask one of its letters. Both interpretations are tried.
MASK_CHARS = "!*@$#%&+|_-."

_BREAK, _MASK, _OTHER_LETTER = 0, 1, 2
_UNKNOWN, _DEAD, _START = -1, 0, 1
_MAX_TRANSITIONS = 2**22


@dataclass(eq=False)
class _Node:
    #: Symbol on the incoming edge.
    symbol: int = _BREAK
    children: dict[int, "_Node"] = field(default_factory=dict)
    #: Maximum edit distance allowed by any term in this subtree.
    slack: int = 0
    #: (term index, maximum edit distance) of the term that ends at this node, if any.
    term: tuple[int, int] | None = None
    #: Intermediate node, with no symbol, that leads to this node when the last two letters are transposed.
    half_swapped: "_Node | None" = None


class LexiconAutomaton:
    """Case-insensitive whole-word matcher for ``terms``, given as (lowercase term, maximum edit distance) pairs."""

    def __init__(self, terms: Sequence[tuple[str, int]]):
        letters = sorted({letter for term, _ in terms for letter in term})
        alphabet = {
            letter: symbol for symbol, letter in enumerate(letters, _OTHER_LETTER + 1)
        }
        self._symbol_count = _OTHER_LETTER + 1 + len(alphabet)
        self._symbol_of = _build_symbol_table(alphabet)
        self._root = _Node(slack=max((max_edits for _, max_edits in terms), default=0))
        for term_index, (term, max_edits) in enumerate(terms):
            node = self._root
            for letter in term:
                parent = node
                node = node.children.setdefault(
                    alphabet[letter], _Node(alphabet[letter])
                )
                node.slack = max(node.slack, max_edits)
                node.half_swapped = _Node(children={parent.symbol: node})
            node.term = (term_index, max_edits)
        self._forget_states()

    def search(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of all words and a (start, end, closest term index, edits) row for each match.

        Words joined by mask characters are tried both separately and as one word, so matches can overlap.
        """
        if self._table.size > _MAX_TRANSITIONS:
            self._forget_states()
        symbols = self._symbol_of[np.frombuffer(f"{text} ".encode("utf-32-le"), "<u4")]
        in_word = symbols > _MASK
        word_starts = np.flatnonzero(in_word & ~np.roll(in_word, 1))
        positions = word_starts
        states = np.full(len(word_starts), _START, np.int32)
        length = 0
        matches = [np.empty((0, 4), np.int64)]
        while positions.size:
            current = symbols[positions]
            accepted = (
                (current <= _MASK)
                & in_word[positions - 1]
                & (self._outcomes[states, 0] != _UNKNOWN)
            )
            ends = positions[accepted]
            matches.append(
                np.column_stack([ends - length, ends, self._outcomes[states[accepted]]])
            )
            states = self._step(states, current)
            is_active = states != _DEAD
            positions = positions[is_active] + 1
            states = states[is_active]
            length = length + 1
        all_matches = np.concatenate(matches)
        return word_starts, all_matches[np.argsort(all_matches[:, 0], kind="stable")]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        transitions = states * self._symbol_count + symbols
        for transition in np.unique(
            transitions[self._table.ravel()[transitions] == _UNKNOWN]
        ).tolist():
            state, symbol = divmod(transition, self._symbol_count)
            reachable: dict[_Node, int] = {}
            for node, edits in self._states[state]:
                if node.symbol != _BREAK or node is self._root:
                    _add_transitions(reachable, node, edits, symbol)
                elif symbol in node.children:
                    _add_epsilon_closure(reachable, node.children[symbol], edits)
            next_state = _DEAD if symbol == _BREAK else self._number(reachable)
            self._table[state, symbol] = next_state
        return self._table.ravel()[transitions]

    def _number(self, reachable: dict[_Node, int]) -> int:
        state = frozenset(reachable.items())
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._table):
                self._table, self._outcomes = (
                    np.vstack([table, np.full_like(table, _UNKNOWN)])
                    for table in (self._table, self._outcomes)
                )
            matches = [
                (edits, node.term[0])
                for node, edits in state
                if node.term and edits <= node.term[1]
            ]
            if matches:
                self._outcomes[state_id] = min(matches)[::-1]
        return self._numbers[state]

    def _forget_states(self) -> None:
        self._states: list[frozenset] = []
        self._numbers: dict[frozenset, int] = {}
        self._table = np.full((2, self._symbol_count), _UNKNOWN, np.int32)
        self._outcomes = np.full((2, 2), _UNKNOWN, np.int32)
        start_state: dict[_Node, int] = {}
        _add_epsilon_closure(start_state, self._root, 0)
        self._number({})
        self._number(start_state)


def _add_transitions(
    reachable: dict[_Node, int], node: _Node, edits: int, symbol: int
) -> None:
    """Add every node reachable from ``node`` by consuming ``symbol``."""
    _add_epsilon_closure(reachable, node, edits + (symbol != node.symbol))
    for label, child in node.children.items():
        _add_epsilon_closure(reachable, child, edits + (label != symbol))
        if (transposed := child.children.get(symbol)) and edits < transposed.slack:
            reachable[transposed.half_swapped] = edits + 1


def _add_epsilon_closure(reachable: dict[_Node, int], node: _Node, edits: int) -> None:
    """Add ``node`` and the descendants reachable through deletions, within the edit budget."""
    if edits <= node.slack and edits < reachable.get(node, edits + 1):
        reachable[node] = edits
        if edits < node.slack:
            for child in node.children.values():
                _add_epsilon_closure(reachable, child, edits + 1)


def _build_symbol_table(alphabet: dict[str, int]) -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    symbols = np.full(len(code_points), _BREAK, np.uint16)
    for match in regex.finditer(
        WORD_PATTERN, code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        symbols[slice(*match.span())] = _OTHER_LETTER
    uppercase = {
        letter.upper(): symbol
        for letter, symbol in reversed(alphabet.items())
        if len(letter.upper()) == 1
    }
    for letter, symbol in (
        dict.fromkeys(MASK_CHARS, _MASK) | uppercase | alphabet
    ).items():
        symbols[ord(letter)] = symbol
    return symbols
