"""Greedy relative Lempel-Ziv parsing of word sequences within a single task.

A text is factored against a reference instead of its own prefix (Kuruppu, Puglisi and Zobel,
"Relative Lempel-Ziv Compression of Genomes", 2010). Here a text's reference is every text in the
task that has a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from threadmill.llm.arrays import TokenizedTexts, ranges, run_starts

# Two arbitrary odd multipliers, which give two independent hashes of a window.
_KEY_MULTIPLIER = 0x9E3779B97F4A7C15
_SECOND_MULTIPLIER = 0xC2B2AE3D27D4EB4F


class WindowIndex:
    """A hash index of the sliding windows of ``length`` words in a batch of texts.

    The texts must be sorted by ``ids``. Word positions are global across all texts. Group g has
    the hash ``keys[g]``, and its window in the text with the smallest id starts at ``firsts[g]``.
    """

    def __init__(self, ids: np.ndarray, texts: pa.Array, length: int) -> None:
        self.ids = ids
        self.words = TokenizedTexts.of(texts)
        self.length = length
        vocab = self.words.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        self._hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64)[
            self.words.codes
        ]

        bounds = self.words.bounds
        starts = ranges(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))
        keys = self._window_hashes(_KEY_MULTIPLIER)[starts]
        order = np.argsort(keys)
        self._starts = starts[order]
        offsets = run_starts(keys[order])
        self.keys, self.firsts = keys[order[offsets]], np.minimum.reduceat(
            self._starts, offsets
        )
        self._groups = np.append(offsets, len(starts))

    def second_hashes(self, starts: np.ndarray) -> np.ndarray:
        """Return secondary hashes of the windows at ``starts``, to extend their 64-bit keys."""
        return self._window_hashes(_SECOND_MULTIPLIER)[starts]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.bounds, positions, "right") - 1

    def long_factors(self, parse_mask: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield the start, length and source text of each factor of the texts in ``parse_mask``.

        A factor starts at a window found in an earlier text and extends while the words match.
        Windows that cross its end may match a different text, so parsing resumes at the first
        of them. The factors therefore cover exactly the words of all duplicate windows.
        """
        group = np.repeat(np.arange(len(self.keys)), np.diff(self._groups))
        duplicates = np.flatnonzero(self._starts != self.firsts[group])
        duplicates = duplicates[np.argsort(self._starts[duplicates])]
        starts = self._starts[duplicates]
        group = group[duplicates]
        text = self.text_at(starts)
        is_seed = parse_mask[text] & (
            self.ids[self.text_at(self.firsts[group])] < self.ids[text]
        )
        starts = starts[is_seed]
        group = group[is_seed]
        text = text[is_seed]

        seed_idx = 0
        while seed_idx < len(starts):
            start = int(starts[seed_idx])
            length, source = self._factor(start, text[seed_idx], group[seed_idx])
            if length:
                yield start, length, source
            seed_idx = max(
                seed_idx + 1, starts.searchsorted(start + length - self.length + 1)
            )

    def _factor(self, start: int, text: int, group: int) -> tuple[int, int]:
        """Return the length and source text of the factor at ``start``.

        The length is 0 if the match is only a hash collision.
        """
        bounds = self.words.bounds
        for source_start in self._origins(group):
            source = int(self.text_at(source_start))
            if self.ids[source] < self.ids[text]:
                max_length = min(
                    bounds[text + 1] - start, bounds[source + 1] - source_start
                )
                length = self._agreement(start, source_start, max_length)
                if length >= self.length:
                    return length, source
        return 0, text

    def _origins(self, group: int) -> Iterator[int]:
        yield self.firsts[group]
        yield from self._starts[self._groups[group] : self._groups[group + 1]]

    def _agreement(self, left: int, right: int, max_length: int) -> int:
        """Return the common prefix length at two word positions, in time linear in that length."""
        codes = self.words.codes
        scan_length = 16 * self.length
        while True:
            scan_length = int(min(scan_length, max_length))
            mismatches = (
                codes[left : left + scan_length] != codes[right : right + scan_length]
            )
            first_mismatch = int(mismatches.argmax())
            if mismatches[first_mismatch] or scan_length == max_length:
                return first_mismatch if mismatches[first_mismatch] else scan_length
            scan_length *= 4

    def _window_hashes(self, multiplier: int) -> np.ndarray:
        n_windows = max(len(self._hashes) - self.length + 1, 0)
        hashes = np.zeros(n_windows, np.uint64)
        for offset in range(self.length):
            hashes += self._hashes[offset : offset + n_windows]
            hashes *= np.uint64(multiplier)
        return hashes
