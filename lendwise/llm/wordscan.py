"""Scan Arrow columns of text with NumPy: bytes, words and word hashes, a block at a time.

Words are runs of digits, letters (A-Z as a-z) and non-ASCII characters.  All of that can be
told from single UTF-8 bytes, so a block of texts is scanned as one array.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text looked at together; arrays of eight bytes for each of them stay within a few dozen MB.
BLOCK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
#: A 64-bit value for every byte, equal for A-Z and a-z.
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        with np.errstate(over="ignore"):
            for i, base in enumerate((_STEP, _BACK)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Block(NamedTuple):
    """Some rows of a column: the number of the first, their bytes, and where each row starts
    (one more entry than rows)."""
    row: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """A column of strings in blocks of whole rows and about ``limit`` bytes; NULL is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Block(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


class Words(NamedTuple):
    """Words of a block: first byte, end, 64-bit hash, and for each row the number of its first word
    (one more entry than rows).  ``sums`` are the running totals that the hashes come from."""
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def prefix_hash(self, length: int) -> np.ndarray:
        """The hash of each word's first ``length`` bytes, or of all of a shorter word."""
        with np.errstate(over="ignore"):
            return _hash(self.sums, self.start, np.minimum(self.end, self.start + length))


def _hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _powers(len(sums))[1][start])


def scan_words(block: Block, in_word: np.ndarray = IN_WORD) -> Words:
    """Find and hash every word of a block; equal words have equal hashes, whatever their case in A-Z.
    ``in_word`` tells for each byte whether it belongs to words."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = in_word[block.data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    # A word ends with its row even if the next row goes on with a letter.
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(block.data))]
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, _ = _powers(len(block.data) + 1)
    with np.errstate(over="ignore"):
        total = np.zeros(len(block.data) + 1, np.uint64)
        np.cumsum(_VALUE[block.data] * powers[:len(block.data)], out=total[1:])
        hashed = _hash(total, start, end)
    return Words(start, end, hashed, np.searchsorted(start, block.offsets), total)


def position_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Where each value stands in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)
