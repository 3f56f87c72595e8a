"""A deterministic transducer whose transitions emit the number of tokens finalized by each input character.

A state holds the last piece of the current encoding and the longer candidate pieces that could still replace its
suffix. Real text reaches few of a large vocabulary's many states, so transitions are compiled lazily.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfrank.llm.tokens.vocabulary import SPACE_MARKER, Vocabulary

START_STATE = 0

# Lower symbols represent characters that never merge. Their value is the token count (up to 4 with byte fallback).
_FIRST_LETTER = 5
_UTF8_LIMITS = (0x80, 0x800, 0x10000)

# A transition is packed into one integer: the target state in the high bits, the emitted token count in the low bits.
_EMISSION_BITS = 8
_EMISSION_MASK = (1 << _EMISSION_BITS) - 1

# Each state uses about 1 KB of the transition table. Above this limit, ``trim`` clears the cache.
_MAX_STATES = 100_000
_NOT_COMPILED = -1

_MIN_LOCKSTEP_LANES = 48


class _State(NamedTuple):
    """A transducer state. ``pending`` counts the tokens not yet emitted, including the piece ``last``.

    Each entry in ``rivals`` is a candidate match: the prefix just consumed, a bitmask of the pieces with that prefix
    that are valid at its position, and the pending token count before it.
    """

    last: int | None
    pending: int
    rivals: tuple[tuple[str, int, int], ...]


class Transducer:
    """Counts tokens in symbol sequences. State IDs are valid until the next call to ``trim``."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._spans = vocabulary.prefix_spans()
        pairs = {pair for piece in vocabulary.pieces for pair in pairwise(piece)}
        self._letters = sorted({char for pair in pairs for char in pair})
        self._width = _FIRST_LETTER + len(self._letters)
        self._symbols = 1 + np.searchsorted(
            _UTF8_LIMITS, np.arange(0x110000), side="right"
        ).astype(np.uint16)
        self._symbols[
            [ord(piece) for piece in vocabulary.pieces if len(piece) == 1]
        ] = 1
        self._symbols[list(map(ord, self._letters))] = np.arange(
            _FIRST_LETTER, self._width
        )
        self._symbols[ord(" ")] = self._symbols[ord(SPACE_MARKER)]
        self._apart = np.ones((self._width, self._width), bool)
        self._apart[
            tuple(self._symbols[[[ord(char) for char in pair] for pair in pairs]].T)
        ] = False
        self._states: list[_State] = []

    def trim(self) -> None:
        """Prepare the transition cache for the next batch, resetting it only if it is empty or over the size limit."""
        if 0 < len(self._states) <= _MAX_STATES:
            return
        self._states, self._moves = [_State(None, 0, ())], np.full(
            self._width, _NOT_COMPILED, np.int32
        )
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._followers: dict[int | None, int] = {
            None: (1 << len(self._vocabulary.pieces)) - 1
        }

    def symbols(self, characters: np.ndarray) -> np.ndarray:
        """Map code points to input symbols."""
        return self._symbols.take(characters)

    def restarts_between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Flag restart points: symbol pairs that are never adjacent in a piece, so the state resets between them."""
        return self._apart.take(left.astype(np.intp) * self._width + right)

    def _compile(self, state: _State, symbol: int) -> tuple[_State, int]:
        """Return the next state and emitted count. Exactly one candidate, or the character alone, ends the encoding."""
        if symbol < _FIRST_LETTER:
            return self._states[START_STATE], state.pending + symbol
        if state.last not in self._followers:
            self._followers[state.last] = self._vocabulary.followers(state.last)
        char = self._letters[symbol - _FIRST_LETTER]
        candidates = []
        matches = []
        for prefix, mask, pending_before in (
            *state.rivals,
            ("", self._followers[state.last], state.pending),
        ):
            if (next_prefix := prefix + char) not in self._spans:
                continue
            first_id, count = self._spans[next_prefix]
            mask = mask >> (first_id - self._spans[prefix][0]) & ((1 << count) - 1)
            if mask & 1 and self._vocabulary.pieces[first_id] == next_prefix:
                matches.append((first_id, pending_before + 1))
                mask ^= 1
            if mask:
                candidates.append((next_prefix, mask, pending_before))
        [(last_piece_id, pending)] = matches
        emitted = min(
            [pending, *(pending_before for _, _, pending_before in candidates)]
        )
        remaining = tuple(
            (prefix, mask, pending_before - emitted)
            for prefix, mask, pending_before in candidates
        )
        return _State(last_piece_id, pending - emitted, remaining), emitted

    def _number(self, state: _State) -> int:
        if (state_id := self._numbers.setdefault(state, len(self._states))) == len(
            self._states
        ):
            self._states.append(state)
            if state_id * self._width == len(self._moves):
                self._moves = np.pad(
                    self._moves, (0, len(self._moves)), constant_values=_NOT_COMPILED
                )
        return state_id

    def _move(self, key: int) -> int:
        if (transition := self._moves.item(key)) == _NOT_COMPILED:
            state_id, symbol = divmod(key, self._width)
            next_state, emitted = self._compile(self._states[state_id], symbol)
            transition = self._number(next_state) << _EMISSION_BITS | emitted
            self._moves[key] = transition
        return transition

    def _step(
        self, states: np.ndarray, symbols: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one vectorized transition and return the next states and emitted token counts."""
        keys = states * self._width + symbols
        transitions = self._moves.take(keys)
        if len(cache_misses := np.flatnonzero(transitions == _NOT_COMPILED)):
            transitions[cache_misses] = [
                self._move(key) for key in keys[cache_misses].tolist()
            ]
        return transitions >> _EMISSION_BITS, transitions & _EMISSION_MASK

    def pending(self, states: np.ndarray) -> np.ndarray:
        """Return the number of tokens each state flushes at the end of a text or at a restart point."""
        return self._step(states, 0)[1]

    def run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process spans of ``symbols`` in lockstep, each from its own state. Return final states and token counts."""
        order = np.argsort(starts - ends)
        positions = starts[order]
        ends = ends[order]
        states = states[order]
        counts = np.zeros(len(order), np.int64)
        while (
            active_lanes := np.count_nonzero(positions < ends)
        ) >= _MIN_LOCKSTEP_LANES:
            states[:active_lanes], emitted = self._step(
                states[:active_lanes], symbols.take(positions[:active_lanes])
            )
            counts[:active_lanes] += emitted
            positions[:active_lanes] += 1
        for lane in range(active_lanes):
            state = int(states[lane])
            count = int(counts[lane])
            for symbol in symbols[positions[lane] : ends[lane]].tolist():
                transition = self._move(state * self._width + symbol)
                state = transition >> _EMISSION_BITS
                count = count + (transition & _EMISSION_MASK)
            states[lane], counts[lane] = state, count
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]
