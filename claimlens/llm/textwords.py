"""Words of Arrow text columns as NumPy offsets and hashes, without a Python object per word.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return. ``bytes.split()`` splits at exactly these, so both ways of reading words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once. It bounds the memory of a task whatever the batch size is.
SLICE_BYTES = 1 << 20

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Words of several texts. Text ``i`` owns the words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and each row's offsets in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    if not len(column):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes; a longer text gets a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, min(end, rows)
        row = min(end, rows)
    pa.default_memory_pool().release_unused()  # a worker lives on and would keep the memory


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find the words of texts that lie one after another in ``data``; ``lower`` maps A-Z."""
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    size = len(data)
    ink = ~_BLANK[data]
    edges = offsets[(offsets > 0) & (offsets < size)]
    begins, stops = ink.copy(), ink.copy()
    begins[1:] &= ~ink[:-1]
    stops[:-1] &= ~ink[1:]
    begins[edges] = ink[edges]
    stops[edges - 1] = ink[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers(base: int, size: int) -> np.ndarray:
    table = _POWERS.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if len(table) > 4 * SLICE_BYTES:  # a single huge text: do not keep its table
            return table
        _POWERS[base] = table
    return table


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    size = len(words.data) + 1
    sums = np.zeros(size, np.uint64)
    np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[: size - 1], out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), size)
    return mix((sums[words.ends] - sums[words.starts]) * back[words.starts] + (words.ends - words.starts).astype(np.uint64))


def sequence_hashes(hashes: np.ndarray, length: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive words, by the run's first word."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for step in range(length):
        total *= np.uint64(base)
        total += hashes[step : step + count]
    return mix(total)
