"""Multi-pattern glob matching with a bit-parallel Shift-And automaton."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from threadmill.llm.arrays import code_points, find, sizes_to_offsets

MAX_TABLE_BYTES = 64 << 20

_GLOB_TOKEN = re.compile(r"\*+|\\.|.", re.DOTALL)
_STATE_WORDS_PER_BATCH = 1 << 19


class GlobAutomaton:
    """Matches whole strings against multiple glob patterns at once.

    ``?`` matches one character and ``*`` matches zero or more, both excluding ``/``. ``**``
    matches anything, and a backslash escapes the next character.

    Each pattern has a start state plus one state per non-star token. The states of all patterns
    are packed into a bit vector of 64-bit words. Each input character shifts the vector by one and
    masks it with the states that character can enter; a star adds a self-loop to the prior state.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        tokenized = [_GLOB_TOKEN.findall(pattern) for pattern in patterns]
        state_counts = [
            1 + sum(token[0] != "*" for token in pattern) for pattern in tokenized
        ]
        self._first_states = sizes_to_offsets(np.array(state_counts, np.int64))
        self._alphabet = np.unique(code_points([*patterns, "/"])[0])
        # The last row covers all characters that do not appear in any pattern.
        shape = (len(self._alphabet) + 1, int(self._first_states[-1]) // 64 + 1)
        if 2 * 8 * shape[0] * shape[1] > MAX_TABLE_BYTES:
            raise ValueError(
                f"the patterns need more than {MAX_TABLE_BYTES} bytes of masks"
            )
        self._enter, self._stay = np.zeros((2, *shape), np.uint64)
        self._start, self._accept = np.zeros((2, shape[1]), np.uint64)

        char_to_row = {chr(point): row for row, point in enumerate(self._alphabet)}
        non_slash_rows = np.delete(np.arange(shape[0]), char_to_row["/"])
        for pattern, state in zip(tokenized, self._first_states.tolist()):
            self._start[state // 64] |= _state_bitmask(state)
            for token in pattern:
                if token[0] == "*":
                    self._stay[
                        non_slash_rows if token == "*" else ..., state // 64
                    ] |= _state_bitmask(state)
                else:
                    state += 1
                    matching_rows = (
                        non_slash_rows if token == "?" else char_to_row[token[-1]]
                    )
                    self._enter[matching_rows, state // 64] |= _state_bitmask(state)
            self._accept[state // 64] |= _state_bitmask(state)

    def first_match(self, texts: list[str]) -> np.ndarray:
        """Return the index of the first pattern that fully matches each text, or -1."""
        pattern_indices = np.full(len(texts), -1)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._start))
        for start in range(0, len(texts), batch_size):
            accepted = (
                self._final_states(texts[start : start + batch_size]) & self._accept
            )
            matched = np.flatnonzero(accepted.any(axis=1))
            word_index = (accepted[matched] != 0).argmax(axis=1)
            bits = accepted[matched, word_index]
            state = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
            pattern_indices[start + matched] = (
                np.searchsorted(self._first_states, state, "right") - 1
            )
        return pattern_indices

    def _final_states(self, texts: list[str]) -> np.ndarray:
        points, sizes = code_points(texts)
        rows = find(self._alphabet, points)
        offsets = sizes_to_offsets(sizes)
        states = np.tile(self._start, (len(texts), 1))
        active = np.arange(len(texts))
        for position in range(sizes.max()):
            active = active[sizes[active] > position]
            row = rows[offsets[active] + position]
            prev_states = states[active]
            shifted = prev_states << 1
            shifted[:, 1:] |= prev_states[:, :-1] >> 63
            states[active] = (shifted & self._enter[row]) | (
                prev_states & self._stay[row]
            )
        return states


def _state_bitmask(state: int) -> np.uint64:
    return np.uint64(1 << state % 64)


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that the pattern matches ``text`` literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)
