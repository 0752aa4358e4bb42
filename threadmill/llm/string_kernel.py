"""The blended-spectrum presence kernel and a Nystroem kernel ridge classifier built on it.

The kernel of two texts is the number of distinct byte n-grams of length 1 to 4 that both contain,
normalized so that a text's self-similarity is 1 (Ionescu, Popescu and Cahill, "String Kernels
for Native Language Identification", 2016).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadmill.llm.arrays import find, sizes_to_offsets, ranges, run_starts

_MAX_NGRAM_LENGTH = 4
_NGRAM_BATCH_SIZE = 8192
_BYTES_AT_ONCE = 1 << 20
_NON_LETTER_BYTES = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)


@dataclass(frozen=True)
class NgramIndex:
    """An inverted index: ``grams[i]`` occurs in the texts ``holders[bounds[i]:bounds[i + 1]]``.

    Each n-gram's bytes are packed into an integer. ``scales`` L2-normalizes each text's vector.
    """

    grams: np.ndarray
    bounds: np.ndarray
    holders: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NgramIndex:
        """Index full texts, lowercased and with runs of ASCII non-letters collapsed to a space."""
        pairs = np.concatenate([np.empty(0, np.uint64), *_iter_longest_ngrams(texts)])
        by_length = []
        for _ in range(_MAX_NGRAM_LENGTH):
            pairs = _unique_values(pairs)
            by_length.append(pairs[pairs & 0xFF << 32 != 0])
            pairs = pairs >> 40 << 32 | pairs & 0xFFFFFFFF
        pairs = np.concatenate(by_length[::-1])
        starts = run_starts(pairs >> 32)
        postings = pairs.astype(np.uint32)
        counts = np.bincount(postings, minlength=len(texts)).astype(np.float32)
        return cls(
            pairs[starts] >> 32, np.append(starts, len(pairs)), postings, counts**-0.5
        )

    def presence(self, gram_idx: np.ndarray) -> np.ndarray:
        """Return a binary presence matrix with a row per ``gram_idx`` and a column per text."""
        counts = self.bounds[gram_idx + 1] - self.bounds[gram_idx]
        matrix = np.zeros((len(gram_idx), len(self.scales)), np.float32)
        postings = self.holders[ranges(self.bounds[gram_idx], counts)]
        matrix[np.repeat(np.arange(len(gram_idx)), counts), postings] = 1
        return matrix

    def shared(self, grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batched indices of the common n-grams in this index and in the sorted ``grams``."""
        other_idx = find(grams, self.grams)
        self_idx = np.flatnonzero(other_idx >= 0)
        for batch in np.array_split(self_idx, len(self_idx) // _NGRAM_BATCH_SIZE + 1):
            yield batch, other_idx[batch]

    def kernel(self, other: NgramIndex) -> np.ndarray:
        """Return the kernel matrix between these texts (rows) and the ``other`` texts (columns)."""
        batches = self.shared(other.grams)
        counts = sum(
            self.presence(left).T @ other.presence(right) for left, right in batches
        )
        return counts * np.outer(self.scales, other.scales)


def _iter_longest_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield chunks of maximum-length n-grams (high 32 bits) with their text indices (low 32 bits).

    Very long inputs are deduplicated early, chunk by chunk.
    """
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    normalized = (
        b" ".join(text.translate(_NON_LETTERS_TO_SPACES).split()) for text in lowercased
    )
    # Zero bytes separate the texts: no n-gram starts or ends with one.
    padded = [b" %b \0\0\0" % text for text in normalized]
    data = b"".join([*padded, bytes(_MAX_NGRAM_LENGTH)])
    bounds = sizes_to_offsets([*map(len, padded)])
    grams = np.ndarray(bounds[-1], ">u4", data, strides=1)
    for start in range(0, len(grams), _BYTES_AT_ONCE):
        part = grams[start : start + _BYTES_AT_ONCE].astype(np.uint64)
        sizes = np.diff(np.clip(bounds, start, start + len(part)))
        pairs = (part << 32 | np.arange(len(texts), dtype=np.uint64).repeat(sizes))[
            part >> 24 != 0
        ]
        yield pairs if len(part) == len(grams) else _unique_values(pairs)


def _unique_values(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[run_starts(values)]


@dataclass(frozen=True)
class KernelClassifier:
    """One-versus-rest kernel ridge regression whose solution is spanned by landmark texts.

    The scores are K A, where K = X L' is the kernel matrix against the landmarks. ``weights`` is
    L' A, with a row per landmark n-gram in ``grams``, so scoring a batch is one matrix product.
    """

    labels: list[str]
    grams: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, landmarks: NgramIndex, kernel: np.ndarray, labels: list[str], ridge: float
    ) -> KernelClassifier:
        """Minimize |K A - Y|^2 + ridge * A' M A, where M is the landmarks' Gram matrix."""
        classes, class_idx = np.unique(np.array(labels, object), return_inverse=True)
        kernel = kernel.astype(np.float64)
        targets = np.eye(len(classes))[class_idx]
        normal_matrix = kernel.T @ kernel + ridge * landmarks.kernel(landmarks)
        dual = np.linalg.lstsq(normal_matrix, kernel.T @ targets, rcond=1e-10)[0]
        dual *= landmarks.scales[:, None]
        batches = (
            landmarks.presence(idx) @ dual
            for idx, _ in landmarks.shared(landmarks.grams)
        )
        return cls(classes.tolist(), landmarks.grams, np.concatenate([*batches]))

    def scores(self, index: NgramIndex) -> np.ndarray:
        """Return regression scores with a row per text and a column per label in ``labels``."""
        batches = index.shared(self.grams)
        raw_scores = sum(
            index.presence(left).T @ self.weights[right] for left, right in batches
        )
        return raw_scores * index.scales[:, None]
