"""Exact, vectorized application of ranked BPE merges to batches of text pieces."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np

from threadmill.llm.arrays import find

# Longer pieces are merged one by one with a heap, since a matrix pass per merge is quadratic.
_MAX_MATRIX_WIDTH = 48


class MergeTable:
    """BPE merge rules, built from token ``pairs`` in priority order and the vocabulary ``ids``."""

    def __init__(self, pairs: Sequence[Sequence[str]], ids: Mapping[str, int]) -> None:
        ranks = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._never = len(pairs)
        self._pairs = np.array(sorted(ranks), np.int64)
        self._ranks = np.array([*map(ranks.get, sorted(ranks)), self._never], np.int32)
        self._merged = np.array([ids[left + right] for left, right in pairs], np.int32)

    def apply(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return a copy of ``symbols`` with each piece merged within its span, and -1 elsewhere."""
        merged = self._merge_short(symbols, starts, sizes)
        for piece in np.flatnonzero(sizes > _MAX_MATRIX_WIDTH):
            span = slice(starts[piece], starts[piece] + sizes[piece])
            merged[span] = self._merge_long(symbols[span].tolist())
        return merged

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[
            find(self._pairs, np.left_shift(left, 32, dtype=np.int64) | right)
        ]

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return an array with each short piece's merged ids at its offset, and -1 elsewhere.

        Pieces of equal width form the rows of a matrix. Each row merges its leftmost lowest-rank
        pair and moves to the next narrower matrix, until it has no mergeable pairs left.
        """
        result = np.full(len(symbols), -1, np.int32)
        max_width = int(sizes[sizes <= _MAX_MATRIX_WIDTH].max(initial=0))
        offsets = np.empty(0, np.int64)
        rows, ranks = np.empty((2, 0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_offsets = starts[sizes == width]
            new_rows = symbols[new_offsets[:, None] + columns]
            new_ranks = np.full_like(new_rows, self._never)
            new_ranks[:, :-1] = self._rank(new_rows[:, :-1], new_rows[:, 1:])
            offsets = np.append(offsets, new_offsets)
            rows = np.vstack([rows, new_rows])
            ranks = np.vstack([ranks, new_ranks])

            done = ranks.min(axis=1) == self._never
            result[offsets[done, None] + columns] = rows[done]
            offsets = offsets[~done]
            rows, ranks = self._merge_best_pairs(rows[~done], ranks[~done])
        return result

    def _merge_best_pairs(
        self, rows: np.ndarray, ranks: np.ndarray
    ) -> list[np.ndarray]:
        """Merge the lowest-rank pair in each row and return both matrices with one fewer column.

        ``ranks`` holds the merge rank of each symbol paired with the next one.
        """
        n_rows, width = rows.shape
        row_idx = np.arange(n_rows)
        merge_pos = ranks.argmin(axis=1)
        rows[row_idx, merge_pos + 1] = self._merged[ranks[row_idx, merge_pos]]
        keep_mask = np.arange(width) != merge_pos[:, None]
        rows, ranks = (
            matrix[keep_mask].reshape(n_rows, width - 1) for matrix in (rows, ranks)
        )
        for left in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((left >= 0) & (left < width - 2))
            ranks[row, left[row]] = self._rank(
                rows[row, left[row]], rows[row, left[row] + 1]
            )
        return [rows, ranks]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one piece in O(n log n). Positions vacated by a merge are set to -1."""
        size = len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def rank_at(left: int) -> int:
            if left < 0 or symbols[left] < 0 or next_pos[left] == size:
                return self._never
            pair = symbols[left] << 32 | symbols[next_pos[left]]
            pair_idx = min(self._pairs.searchsorted(pair), len(self._pairs) - 1)
            return (
                int(self._ranks[pair_idx])
                if self._pairs[pair_idx] == pair
                else self._never
            )

        heap = sorted((rank_at(left), left) for left in range(size))
        while heap and heap[0][0] < self._never:
            rank, left = heapq.heappop(heap)
            if rank == rank_at(left):
                right = next_pos[left]
                symbols[left], symbols[right] = int(self._merged[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for changed_pos in (prev_pos[left], left):
                    heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
        return symbols
