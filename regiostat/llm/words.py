"""Word and word-shingle hashing for whole Arrow string columns.

A word is a run of bytes other than space and the control characters 9 to 13
(tab, line feed, vertical tab, form feed, carriage return). All of these are
single bytes in UTF-8, so words are found on the encoded text without
decoding it. Hashes are 64-bit, depend on the word alone (not on its place,
the batch or the process) and are computed with numpy for many rows at once.
A null row counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = (9, 10, 11, 12, 13, 32)

#: Odd multipliers of the polynomial hashes, and of the final mixing.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
MIX = 0xD6E8FEB86659FD93

#: Bytes handled at once; a longer word gets a block of its own.
BLOCK = 1 << 20

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= 2 * BLOCK:
            _powers[base] = table
    return table


def _byte_values(lower: bool) -> np.ndarray:
    """Value of each byte in a word's hash; 0 for separators."""
    values = np.arange(1, 257, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    values[list(SEPARATORS)] = 0
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over the others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(MIX)
    return hashes ^ (hashes >> np.uint64(29))


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset at which each row starts, then the end."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _blocks(data: np.ndarray, values: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of about BLOCK bytes that start at a row's start or at a separator."""
    start, size = 0, len(data)
    while start < size:
        end = min(start + BLOCK, size)
        if end < size:
            back = np.flatnonzero(values[data[start + 1 : end]] == 0)
            if len(back):
                end = start + 1 + int(back[-1])
            else:
                row = edges[np.searchsorted(edges, start, "right") :]
                step = size
                for at in range(end, size, BLOCK):
                    ahead = np.flatnonzero(values[data[at : at + BLOCK]] == 0)
                    if len(ahead):
                        step = at + int(ahead[0])
                        break
                end = min(step, int(row[0]) if len(row) else size)
        yield start, end
        start = end


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, in order, and for each row the number of words before it.

    With lower, A to Z count as a to z. The second array has one element more
    than the column: its last is the number of all words.
    """
    data, edges = utf8_bytes(column)
    values = _VALUES[lower]
    hashes, begins = [], []
    for start, end in _blocks(data, values, edges):
        block = values[data[start:end]]
        inside = block != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        rows = edges[np.searchsorted(edges, start) : np.searchsorted(edges, end)] - start
        first[rows] = inside[rows]
        at = np.flatnonzero(first)
        if not len(at):
            continue
        block *= _power_table(BYTE_BASE, max(BLOCK, len(block)))[: len(block)]
        back = _power_table(pow(BYTE_BASE, -1, 1 << 64), max(BLOCK, len(block)))
        hashes.append(np.add.reduceat(block, at) * back[at])
        begins.append(at + start)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(begins), edges)


def shingle_hashes(words: np.ndarray, edges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of size words within a row, and the number of runs before each row.

    words and edges are those of word_hashes. A row with fewer words, but at
    least one, has one run: all its words. A row without words has none.
    """
    counts = np.diff(edges)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_edges = np.concatenate([[0], np.cumsum(runs)])
    powers = _power_table(WORD_BASE, 64)
    total = len(words)
    sums = np.zeros(total, np.uint64)
    for k in range(size):
        sums[: total - k] += words[k:] * powers[k]
    at = np.repeat(edges[:-1] - out_edges[:-1], runs) + np.arange(out_edges[-1])
    found = sums[at]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[edges[row] : edges[row + 1]]
        found[out_edges[row]] = (own * powers[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(found), out_edges
