r"""Pre-tokenization for byte-level BPE, implemented without a regular expression.

Slice boundaries match those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A lookup table maps each code point to a character class, and each class defines a transition
function of a small DFA. Function composition is associative, so a parallel prefix scan computes
the state after every code point at once (Ladner and Fischer, 1980). The previous, current and next
states then determine whether a slice starts there.
"""

import sys
from enum import IntEnum
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ENDING is a single-letter contraction suffix (s, t, m or d). BLANK is the space character, and
# SPACE is any other whitespace.
CharClass = IntEnum(
    "Kind", "SIGN LETTER NUMBER BLANK SPACE APOSTROPHE ENDING R_OR_V E L", start=0
)
# OPEN is an apostrophe that may start a contraction. OUTSIDE is the state before and after a text.
State = IntEnum(
    "State",
    "OUTSIDE SIGNS WORD NUMBER BLANK SPACE OPEN NEEDS_E NEEDS_L CONTRACTED",
    start=0,
)

_SPECIAL_CHARACTERS = {
    CharClass.BLANK: " ",
    CharClass.APOSTROPHE: "'",
    CharClass.ENDING: "stmd",
    CharClass.R_OR_V: "rv",
    CharClass.E: "e",
    CharClass.L: "l",
    # Arrow treats the information separators as whitespace, but Unicode does not.
    CharClass.SIGN: "\x1c\x1d\x1e\x1f",
}
_CONTRACTIONS = {
    (State.OPEN, CharClass.ENDING): State.CONTRACTED,
    (State.OPEN, CharClass.R_OR_V): State.NEEDS_E,
    (State.OPEN, CharClass.L): State.NEEDS_L,
    (State.NEEDS_E, CharClass.E): State.CONTRACTED,
    (State.NEEDS_L, CharClass.L): State.CONTRACTED,
}
_RUN_STATES = {
    CharClass.SIGN: State.SIGNS,
    CharClass.NUMBER: State.NUMBER,
    CharClass.BLANK: State.BLANK,
    CharClass.SPACE: State.SPACE,
}
_WHITESPACE_STATES = (State.BLANK, State.SPACE)
_PARTIAL_CONTRACTION_STATES = (State.NEEDS_E, State.NEEDS_L)


class Pretokenizer(NamedTuple):
    """DFA lookup tables. Transition functions are indexed, with the per-class functions first."""

    classes: np.ndarray
    functions: np.ndarray
    composed: np.ndarray
    begins: np.ndarray

    def cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each slice's start byte offset, followed by the end offset of ``data``.

        ``data`` holds concatenated UTF-8 texts delimited by ``bounds``.
        """
        offsets = np.flatnonzero((data & 0xC0) != 0x80)
        char_bounds = np.unique(np.searchsorted(offsets, bounds))
        first_chars = char_bounds[:-1]
        last_chars = char_bounds[1:] - 1
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        states = self._states(self.classes.take(code_points), first_chars).astype(
            np.uint16
        )

        prev_states = np.roll(states, 1)
        next_states = np.roll(states, -1)
        prev_states[first_chars] = next_states[last_chars] = State.OUTSIDE
        is_start = self.begins.take(
            (prev_states * len(State) + states) * len(State) + next_states
        )
        return np.append(offsets[is_start], len(data))

    def _states(self, classes: np.ndarray, first_chars: np.ndarray) -> np.ndarray:
        """Compute the state after each code point with a prefix scan.

        The span doubles until every composed transition is independent of its input state.
        """
        transitions, span = classes.astype(np.uint16), 1
        transitions[first_chars] = self.composed[len(CharClass), classes[first_chars]]
        is_constant = (self.functions == self.functions[:, :1]).all(axis=1)
        while not is_constant.take(transitions).all():
            pairs = transitions[:-span] * len(self.functions) + transitions[span:]
            transitions[span:], span = self.composed.take(pairs), 2 * span
        return self.functions[:, State.OUTSIDE].take(transitions)


@cache
def splitter() -> Pretokenizer:
    """Build the DFA tables, including the closure of its transitions under composition."""
    functions = [
        tuple(_next_state(state, char_class) for state in State)
        for char_class in CharClass
    ]
    functions.append((State.OUTSIDE,) * len(State))

    def compose_all_pairs() -> list[tuple]:
        return [
            tuple(second[state] for state in first)
            for first in functions
            for second in functions
        ]

    while new_functions := set(compose_all_pairs()).difference(functions):
        functions += sorted(new_functions)
    composed = np.array(list(map(functions.index, compose_all_pairs())), np.uint16)
    is_start = np.array([_begins_slice(*states) for states in product(State, repeat=3)])
    return Pretokenizer(
        _build_char_classes(),
        np.array(functions, np.uint8),
        composed.reshape(len(functions), -1),
        is_start,
    )


def _build_char_classes() -> np.ndarray:
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(list(map(chr, code_points.tolist())))
    classes = np.full(sys.maxunicode + 1, CharClass.SIGN, np.uint8)
    classes[code_points[pc.utf8_is_numeric(characters)]] = CharClass.NUMBER
    classes[code_points[pc.utf8_is_alpha(characters)]] = CharClass.LETTER
    classes[code_points[pc.utf8_is_space(characters)]] = CharClass.SPACE
    for char_class, special_chars in _SPECIAL_CHARACTERS.items():
        classes[list(map(ord, special_chars))] = char_class
    return classes


def _next_state(state: State, char_class: CharClass) -> State:
    if char_class == CharClass.APOSTROPHE:
        return (
            State.SIGNS
            if state in (State.SIGNS, State.OPEN, State.BLANK)
            else State.OPEN
        )
    return _CONTRACTIONS.get(
        (state, char_class), _RUN_STATES.get(char_class, State.WORD)
    )


def _begins_slice(prev_state: State, state: State, next_state: State) -> bool:
    if state in _WHITESPACE_STATES:
        # The last character of a whitespace run starts a new slice if non-whitespace follows.
        return prev_state not in _WHITESPACE_STATES or next_state not in (
            *_WHITESPACE_STATES,
            State.OUTSIDE,
        )
    if state in _PARTIAL_CONTRACTION_STATES:
        return next_state != State.CONTRACTED
    prefix_states = {
        State.WORD: _PARTIAL_CONTRACTION_STATES,
        State.SIGNS: (State.OPEN,),
    }.get(state, ())
    return state != State.CONTRACTED and prev_state not in (
        state,
        State.BLANK,
        *prefix_states,
    )
