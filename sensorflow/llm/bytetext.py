"""Vectorised helpers on columns of UTF-8 text, used inside Spark tasks.

A text column arrives as an Arrow array; its bytes are read in place, a block of rows at a
time, so that a task's memory depends on the block (and on its longest text), not on the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows of about ``block_bytes``.

    ``offsets`` has one entry more than the run has rows. A null text is empty. A longer text
    makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class RollingHash:
    """64-bit hashes of any byte ranges of one block, from prefix sums of its bytes."""

    def __init__(self, data: np.ndarray):
        powers = _powers(_MULTIPLIER, len(data))
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers, out=self._prefix[1:])
        self._inverse = _powers(_INVERSE, len(data) + 1)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for every pair; equal bytes give equal hashes."""
        return mix((self._prefix[ends] - self._prefix[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every run of ``width`` bytes, by its start."""
        count = max(0, len(self._prefix) - width)
        return mix((self._prefix[width:] - self._prefix[:count]) * self._inverse[:count])


_POWER_TABLES: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64; tables up to two blocks long are kept between calls."""
    table = _POWER_TABLES.get(base)
    if table is None or len(table) < count:
        table = np.full(max(count, 2 * BLOCK_BYTES), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if len(table) == 2 * BLOCK_BYTES:
            _POWER_TABLES[base] = table
    return table[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(31))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    return values


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table over byte values, true inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first word of each row)`` of the maximal runs of word bytes, never across rows."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    row_starts = offsets[:-1]
    edges = np.zeros(len(data) + 1, bool)
    edges[row_starts] = True
    starts = np.flatnonzero(inside & (~before | edges))
    ends = np.flatnonzero(before & (~inside | edges))
    return starts, ends, np.searchsorted(starts, offsets)


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every range, one range after another."""
    total = int(lengths.sum())
    if total == 0:
        return np.empty(0, np.int64)
    first = np.cumsum(lengths) - lengths
    return np.repeat(starts - first, lengths) + np.arange(total)
