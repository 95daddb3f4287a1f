"""Words, lines and windows of whole texts, found with numpy in the UTF-8 buffers of Arrow columns.

Spark hands a column to Python as Arrow arrays. Here a whole array is cut into words at once, by byte
lookup tables, so no Python code runs per word. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20

_BYTES = np.arange(256)
#: Bytes of words that white space ends (space, tab, line feed, vertical tab, form feed, carriage return).
VISIBLE = ~(((_BYTES >= 9) & (_BYTES <= 13)) | (_BYTES == 32))
#: Bytes of words made of digits, lower-case ASCII letters and everything beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Odd multipliers that make a hash of a window depend on the order of its words.
_ODD = np.random.default_rng(20180106).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Texts:
    """Texts back to back: ``data[offsets[i]:offsets[i + 1]]`` are the UTF-8 bytes of text ``i``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """A-Z in lower case; all other characters stay."""
        return Texts(_LOWER[self.data], self.offsets)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        return _sums(values, self.offsets)


@dataclass
class Pieces:
    """Words or lines of texts: ``starts`` and ``ends`` in the texts' bytes, ``first[i]`` the number of
    pieces before text ``i``, and ``values`` the pieces themselves."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    values: pa.Array

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The text that each piece belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per piece over each text."""
        return _sums(values, self.first)

    def codes(self) -> tuple[np.ndarray, pa.Array]:
        """A small integer per piece, equal for equal pieces, and the distinct pieces it points to."""
        found = self.values.dictionary_encode()
        return found.indices.to_numpy(zero_copy_only=False).astype(np.int64), found.dictionary


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def texts_of(column: pa.Array) -> Texts:
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.zeros(1, np.int64)
    if len(column):
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of runs of rows with about ``size`` bytes each, so that working memory does not grow with the
    batch. A row counts for some bytes beside its text; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False) + np.int64(256)
    run = (np.cumsum(sizes, dtype=np.int64) - sizes) // size
    cuts = np.flatnonzero(np.diff(run)) + 1
    yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(column)]) if len(column) else ()


def _pieces(texts: Texts, inside: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Pieces:
    lengths = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=lengths[1:])
    held = np.ascontiguousarray(texts.data[inside])
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(lengths), pa.py_buffer(held)])
    return Pieces(starts, ends, np.searchsorted(starts, texts.offsets), values)


def words_of(texts: Texts, of_word: np.ndarray) -> Pieces:
    """Longest runs of bytes marked in ``of_word``; no word reaches into the next text."""
    inside, bounds = of_word[texts.data], texts.offsets
    follows, goes_on = np.zeros_like(inside), np.zeros_like(inside)
    follows[1:], goes_on[:-1] = inside[:-1], inside[1:]
    follows[bounds[bounds < len(inside)]] = False
    goes_on[bounds[bounds > 0] - 1] = False
    return _pieces(texts, inside, np.flatnonzero(inside & ~follows), np.flatnonzero(inside & ~goes_on) + 1)


def lines_of(texts: Texts) -> Pieces:
    """Parts of each text that line feeds end or part. A text that ends with a line feed has no line after it."""
    breaks, bounds = texts.data == 10, texts.offsets
    last = bounds[1:][np.diff(bounds) > 0]
    begins = np.zeros(len(breaks) + 1, bool)
    begins[1:] = breaks
    begins[last] = False
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    ends = np.union1d(np.flatnonzero(breaks), last[~breaks[last - 1]])
    return _pieces(texts, ~breaks, np.flatnonzero(begins), ends)


def word_hashes(words: Pieces) -> np.ndarray:
    """A 64-bit hash per word, the same in every task."""
    codes, distinct = words.codes()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))
    return hashes[codes] if len(codes) else np.zeros(0, np.uint64)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each ``width`` consecutive values; the last ``width - 1`` positions have none."""
    n = max(0, len(values) - width + 1)
    values, total = values.astype(np.uint64), np.zeros(n, np.uint64)
    for i in range(width):
        total += values[i : i + n] * _ODD[i]
    return mixed(total)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits of the result; distinct values stay distinct."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def windows_within(words: Pieces, width: int) -> np.ndarray:
    """Positions of words at which a window of ``width`` words starts and ends in the same text."""
    room = np.repeat(words.first[1:], words.counts) - np.arange(len(words))
    return np.flatnonzero(room >= width)
