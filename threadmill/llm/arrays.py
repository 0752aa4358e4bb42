"""Arrow and numpy helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Every white-space character, as the number that its one to three UTF-8 bytes spell.
_UTF8_WHITESPACE = [
    int.from_bytes(blank.encode(), "big")
    for blank in filter(str.isspace, map(chr, range(0x3001)))
]


def cuts(sizes: pa.Array, max_size: int, max_rows: int = 10_000) -> Iterator[slice]:
    """Consecutive stretches of rows of these ``sizes`` within both limits, or of a single row."""
    starts = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    first = 0
    while first < len(sizes):
        fitting = int(np.searchsorted(starts, starts[first] + max_size, "right")) - 1
        end = min(max(fitting, first + 1), first + max_rows)
        yield slice(first, end)
        first = end


def iter_text_chunks(
    batches: Iterable[pa.Array], max_bytes: int, max_rows: int = 10_000
) -> Iterator[pa.Array]:
    """The texts of ``batches`` in chunks of bounded size, with null read as empty."""
    for texts in batches:
        for cut in cuts(pc.binary_length(texts), max_bytes, max_rows):
            yield texts[cut].fill_null("")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and then where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes of all these ranges, one range after the other."""
    laid = sizes_to_offsets(sizes)
    return np.arange(laid[-1]) + np.repeat(starts - laid[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indexes at which a run of rows that are equal in all ``columns`` begins."""
    begins = np.ones(len(columns[0]), bool)
    begins[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(begins)


def find(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each of ``wanted`` in the sorted array ``ordered``, or -1 if it is absent."""
    if not len(ordered):
        return np.full(wanted.shape, -1)
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[at] == wanted, at, -1)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all ``texts`` end to end, and how many each text has."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return points, np.fromiter(map(len, texts), np.int64, len(texts))


def joined(
    items: pa.Array, bounds: np.ndarray, separator: str | bytes = " "
) -> pa.Array:
    """The items between every two consecutive ``bounds``, joined by ``separator``."""
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)
    return pc.binary_join(lists, pa.scalar(separator, items.type))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts: text i has ``spellings[codes[bounds[i]:bounds[i + 1]]]``."""

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        parts = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
        items = parts.flatten()
        is_word = pc.binary_length(items).to_numpy() > 0
        coded = items.filter(is_word).dictionary_encode()
        ends = sizes_to_offsets(parts.value_lengths().to_numpy())
        bounds = ends - np.searchsorted(np.flatnonzero(~is_word), ends)
        return cls(coded.dictionary, coded.indices.to_numpy(), bounds)

    @classmethod
    def with_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Words that add up to the texts, cut where a run of white space begins in ASCII."""
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        content = b"".join(encoded)
        text_bounds = sizes_to_offsets([*map(len, encoded)])
        data = np.frombuffer(content, np.uint8)
        blanks = np.flatnonzero((data == 0x20) | (data >= 0x09) & (data <= 0x0D))
        before = np.ndarray(len(data), ">u4", bytes(4) + content, strides=1)[blanks]
        in_run = np.isin(
            [before & 0xFF, before & 0xFFFF, before & 0xFFFFFF], _UTF8_WHITESPACE
        ).any(axis=0)
        is_bound = np.zeros(len(data) + 1, bool)
        is_bound[blanks[~in_run]] = is_bound[text_bounds] = True
        bounds = np.flatnonzero(is_bound).astype(np.int32)
        buffers = map(pa.py_buffer, (bounds, content))
        coded = pa.StringArray.from_buffers(
            len(bounds) - 1, *buffers
        ).dictionary_encode()
        return cls(
            coded.dictionary, coded.indices.to_numpy(), bounds.searchsorted(text_bounds)
        )

    def spell(self, positions: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Texts of the words at ``positions``, which ``bounds`` divides among them."""
        return joined(self.spellings.take(self.codes[positions]), bounds)
