r"""Pre-tokenise text into pieces for byte-level BPE, without a regular expression.

The pieces are the matches of the GPT-2 split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A small state machine reads each character's class. The previous, current and next states determine
whether a piece starts at that character. Each character defines a state transition function, and
function composition is associative, so all states can be computed with a vectorised prefix scan.
"""

from dataclasses import dataclass
from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemart.llm import ragged
from casemart.llm.words import (
    characters_among,
    characters_where,
    code_points,
    starts_character,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# EDGE marks a text boundary. BLANK is any whitespace other than a space. The last four are the
# letters used in contractions.
Kind = IntEnum(
    "Kind", "EDGE SYMBOL APOSTROPHE SPACE BLANK DIGIT LETTER STMD RV E L", start=0
)
# QUOTE is an apostrophe that starts a piece, and so may become a CONTRACTION.
State = IntEnum(
    "State",
    "EDGE SYMBOLS SPACE BLANK DIGITS LETTERS QUOTE QUOTE_RV QUOTE_L CONTRACTION",
    start=0,
)

_DEFAULT_TRANSITIONS = {
    Kind.EDGE: State.EDGE,
    Kind.SYMBOL: State.SYMBOLS,
    Kind.APOSTROPHE: State.QUOTE,
    Kind.SPACE: State.SPACE,
    Kind.BLANK: State.BLANK,
    Kind.DIGIT: State.DIGITS,
}
_SPECIAL_TRANSITIONS = {
    (State.SYMBOLS, Kind.APOSTROPHE): State.SYMBOLS,
    (State.SPACE, Kind.APOSTROPHE): State.SYMBOLS,
    (State.QUOTE, Kind.APOSTROPHE): State.SYMBOLS,
    (State.QUOTE, Kind.STMD): State.CONTRACTION,
    (State.QUOTE, Kind.RV): State.QUOTE_RV,
    (State.QUOTE, Kind.L): State.QUOTE_L,
    (State.QUOTE_RV, Kind.E): State.CONTRACTION,
    (State.QUOTE_L, Kind.L): State.CONTRACTION,
}
# States to fall back to when a contraction is incomplete.
_FALLBACK_STATES = {
    State.QUOTE: State.SYMBOLS,
    State.QUOTE_RV: State.LETTERS,
    State.QUOTE_L: State.LETTERS,
}
_WHITESPACE_STATES = (State.SPACE, State.BLANK)


def piece_starts(texts: pa.Array) -> np.ndarray:
    """Return a mask over the texts' UTF-8 bytes that is true where a piece starts."""
    machine = _build_state_machine()
    codes, offsets = code_points(texts)
    states = machine.scan(np.insert(machine.kinds[codes], offsets, Kind.EDGE))
    prev = states[:-2]
    curr = states[1:-1]
    next_ = states[2:]
    is_start = machine.begins_piece[_flat_index(prev << 4 | curr, next_)]

    mask = starts_character(ragged.flat_bytes(texts)[0])
    mask[mask.copy()] = is_start[curr != np.uint8(State.EDGE)]
    return mask


def _next_state(state: State, kind: Kind) -> State:
    return _SPECIAL_TRANSITIONS.get(
        (state, kind), _DEFAULT_TRANSITIONS.get(kind, State.LETTERS)
    )


def _begins_piece(prev: State, curr: State, next_: State) -> bool:
    if prev in (State.EDGE, State.CONTRACTION):
        return True
    if curr in _WHITESPACE_STATES:
        # The last character of a whitespace run starts a new piece, unless the run ends the text.
        return prev not in _WHITESPACE_STATES or next_ not in (
            *_WHITESPACE_STATES,
            State.EDGE,
        )
    if prev == State.SPACE or curr == State.CONTRACTION:
        return False
    if curr in (State.QUOTE_RV, State.QUOTE_L):
        return next_ != State.CONTRACTION
    return _FALLBACK_STATES.get(prev, prev) != _FALLBACK_STATES.get(curr, curr)


@dataclass(frozen=True)
class _StateMachine:
    """Lookup tables for the state machine.

    Character sequences produce only a few dozen distinct transition functions, so each has a
    one-byte id. The transition id of a single character is its ``Kind`` value.
    """

    kinds: np.ndarray
    composed: np.ndarray
    applied: np.ndarray
    begins_piece: np.ndarray

    def scan(self, func_ids: np.ndarray) -> np.ndarray:
        """Return the state after each transition, using a recursive pairwise prefix scan."""
        states = np.empty_like(func_ids)
        if len(func_ids) > 1:
            states[1::2] = self.scan(
                self.composed[_flat_index(func_ids[:-1:2], func_ids[1::2])]
            )
        prev_states = np.insert(states[1:-1:2], 0, State.EDGE)
        states[::2] = self.applied[_flat_index(func_ids[::2], prev_states)]
        return states


@cache
def _build_state_machine() -> _StateMachine:
    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    transitions = [tuple(_next_state(state, kind) for state in State) for kind in Kind]
    functions = list(transitions)
    for function in functions:
        functions += sorted(
            {compose(function, step) for step in transitions}.difference(functions)
        )

    composed, applied = np.zeros((2, 256, 256), np.uint8)
    applied[: len(functions), : len(State)] = functions
    for (row, first), (column, second) in product(enumerate(functions), repeat=2):
        composed[row, column] = functions.index(compose(first, second))
    starts = np.zeros((16, 16, 256), bool)
    for states in product(State, repeat=3):
        starts[states] = _begins_piece(*states)
    return _StateMachine(
        _classify_code_points(), composed.ravel(), applied.ravel(), starts.ravel()
    )


def _classify_code_points() -> np.ndarray:
    """Return the ``Kind`` of every code point. The first matching condition takes precedence."""
    conditions = {
        Kind.APOSTROPHE: characters_among("'"),
        Kind.SPACE: characters_among(" "),
        Kind.BLANK: characters_among(WHITE_SPACE),
        Kind.STMD: characters_among("stmd"),
        Kind.RV: characters_among("rv"),
        Kind.E: characters_among("e"),
        Kind.L: characters_among("l"),
        Kind.LETTER: characters_where(pc.utf8_is_alpha),
        Kind.DIGIT: characters_where(pc.utf8_is_numeric),
    }
    return np.select(list(conditions.values()), list(conditions), Kind.SYMBOL).astype(
        np.uint8
    )


def _flat_index(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return indices into a flattened table with 256 columns."""
    return rows.astype(np.uint16) << 8 | columns
