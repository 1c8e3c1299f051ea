r"""Find pre-token boundaries for byte-level BPE using a parallel prefix scan instead of a regex.

The pre-tokens are the matches of
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.

Each code point is assigned a character class that also encodes the pattern's lookahead. Each class
defines a transition function of a small finite automaton. Function composition is associative, so a
prefix scan computes the state at every position in O(log n) array operations (Ladner and Fischer,
"Parallel Prefix Computation", 1980). Only a few hundred compositions exist, so each is encoded as a
small integer id and composing two is a table lookup.
"""

from __future__ import annotations

import sys
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskflow.llm.arrays import pack_binary

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


class CharClass(IntEnum):
    """Character classes for code points. The last four depend on lookahead."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    WHITE = 3
    LEADING_SPACE = 4
    LAST_WHITE = 5
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7


class State(IntEnum):
    """Automaton state: the type of the current pre-token, or the number of letters left in its contraction."""

    CLOSED = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    WHITES = 4
    SPACE = 5
    LACKS_ONE = 6
    LACKS_TWO = 7


_START_STATES = {
    CharClass.OTHER: State.OTHERS,
    CharClass.LETTER: State.LETTERS,
    CharClass.NUMBER: State.NUMBERS,
    CharClass.WHITE: State.WHITES,
    CharClass.LEADING_SPACE: State.SPACE,
    CharClass.LAST_WHITE: State.CLOSED,
    CharClass.SHORT_CONTRACTION: State.LACKS_ONE,
    CharClass.LONG_CONTRACTION: State.LACKS_TWO,
}


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether the code point starts a new pre-token."""
    if state in (State.LACKS_ONE, State.LACKS_TWO):
        return (State.CLOSED if state == State.LACKS_ONE else State.LACKS_ONE), False
    if char_class in (
        CharClass.SHORT_CONTRACTION,
        CharClass.LONG_CONTRACTION,
    ) and state in (State.OTHERS, State.SPACE):
        return State.OTHERS, False
    continues_token = (
        state == State.SPACE or state == _START_STATES[char_class] != State.CLOSED
    )
    return _START_STATES[char_class], not continues_token


def _composition_closure(generators: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return all distinct compositions of the given transition functions."""
    transitions = list(dict.fromkeys(generators))
    for first in transitions:
        for second in generators:
            if (composed := tuple(second[state] for state in first)) not in transitions:
                transitions.append(composed)
    return transitions


def char_offsets(utf8: np.ndarray) -> np.ndarray:
    """Return the byte offset of each code point, followed by the total byte length."""
    return np.flatnonzero(np.append((utf8 & 0xC0) != 0x80, True))


def _build_char_class_table() -> np.ndarray:
    code_points = np.setdiff1d(
        np.arange(sys.maxunicode + 1), np.arange(0xD800, 0xE000), assume_unique=True
    )
    utf8 = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = pack_binary(utf8, char_offsets(utf8)).cast(pa.large_string())
    char_classes = np.full(sys.maxunicode + 1, CharClass.OTHER, np.uint8)
    char_classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = (
        CharClass.LETTER
    )
    char_classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = (
        CharClass.NUMBER
    )
    char_classes[list(WHITE_SPACE)] = CharClass.WHITE
    return char_classes


class Pretokenizer:
    """Vectorized pre-tokenizer backed by character class and state transition lookup tables."""

    def __init__(self) -> None:
        self._kind_of = _build_char_class_table()
        base_transitions = [
            tuple(_transition(state, char_class)[0] for state in State)
            for char_class in CharClass
        ]
        reset_transitions = [
            (transition[State.CLOSED],) * len(State) for transition in base_transitions
        ]
        transitions = _composition_closure(base_transitions + reset_transitions)
        transition_to_id = {
            transition: index for index, transition in enumerate(transitions)
        }
        self._plain = np.array(
            [transition_to_id[transition] for transition in base_transitions], np.int32
        )
        self._restarting = np.array(
            [transition_to_id[transition] for transition in reset_transitions], np.int32
        )
        self._composed = np.array(
            [
                [
                    transition_to_id[tuple(second[state] for state in first)]
                    for second in transitions
                ]
                for first in transitions
            ],
            np.int32,
        )
        self._starts_slice = np.array(
            [
                [_transition(prefix[0], char_class)[1] for char_class in CharClass]
                for prefix in transitions
            ]
        )

    @staticmethod
    def _look_up(
        table: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        return table.take(rows * table.shape[1] + columns)

    def _scan(self, transition_ids: np.ndarray) -> np.ndarray:
        """Run an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill in even positions."""
        prefixes = transition_ids.copy()
        if len(transition_ids) > 1:
            prefixes[1::2] = self._scan(
                self._look_up(
                    self._composed, transition_ids[:-1:2], transition_ids[1::2]
                )
            )
            prefixes[2::2] = self._look_up(
                self._composed, prefixes[1:-1:2], transition_ids[2::2]
            )
        return prefixes

    def _classify(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        char_classes = self._kind_of.take(code_points)
        is_whitespace = char_classes == CharClass.WHITE.value
        is_non_whitespace = np.append(~is_whitespace, False)
        is_non_whitespace[text_offsets] = False
        last_whitespace = np.flatnonzero(is_whitespace & is_non_whitespace[1:])
        char_classes[last_whitespace] = np.where(
            code_points[last_whitespace] == ord(" "),
            CharClass.LEADING_SPACE,
            CharClass.LAST_WHITE,
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        remaining_chars = (
            text_offsets[np.searchsorted(text_offsets, apostrophes, "right")]
            - apostrophes
        )
        for suffix in CONTRACTIONS:
            matches = apostrophes[remaining_chars > len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            char_classes[matches] = (
                CharClass.SHORT_CONTRACTION
                if len(suffix) == 1
                else CharClass.LONG_CONTRACTION
            )
        return char_classes

    def slice_offsets(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return pre-token offsets into the code points of concatenated texts. No pre-token spans two texts."""
        char_classes = self._classify(code_points, text_offsets)
        transition_ids = self._plain.take(char_classes)
        text_starts = text_offsets[text_offsets < len(code_points)]
        transition_ids[text_starts] = self._restarting.take(char_classes[text_starts])
        is_start = np.zeros(len(code_points) + 1, bool)
        is_start[1:-1] = self._look_up(
            self._starts_slice, self._scan(transition_ids)[:-1], char_classes[1:]
        )
        is_start[text_offsets] = True
        return np.flatnonzero(is_start)
