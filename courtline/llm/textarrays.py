"""Numpy views of text columns: bytes, words and word shingles of whole Arrow batches.

Functions here run inside Spark's Arrow functions. They look at the UTF-8 buffer
of a column directly, in slices of about ``CHUNK_BYTES``, so that memory stays
bounded while no text is cut: a longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]

#: Bytes that separate words: blanks and the control characters from tab to carriage return.
BLANKS = np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes that are no letter, digit or part of a non-ASCII character.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_SLICE_POWERS = _powers(_ODD, CHUNK_BYTES + 1), _powers(_ODD_INVERSE, CHUNK_BYTES + 1)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Smaller batches, for results that take much memory per row."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: first row, end row, their bytes, row offsets in these.

    NULL reads as an empty text.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a slice, A-Z read as a-z, and each text's offsets in them."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    up, down = _SLICE_POWERS
    if len(data) >= len(up):
        up, down = _powers(_ODD, len(data) + 1), _powers(_ODD_INVERSE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order of their first word."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * _ODD + words[k : k + n]
    return mixed(total)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of a column: its number and the sorted distinct hashes of its word shingles.

    A text with fewer than ``size`` words, but not none, has its whole word
    sequence as its only shingle; a text without words has none.
    """
    for first, end, data, offsets in text_slices(column):
        words, at = word_hashes(data, offsets, BLANKS)
        hashes = window_hashes(words, size)
        for row in range(end - first):
            a, b = at[row], at[row + 1]
            if b - a >= size:
                yield first + row, np.unique(hashes[a : b - size + 1])
            else:
                yield first + row, window_hashes(words[a:b], b - a) if b > a else hashes[:0]


def binary_column(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays as rows of a binary column."""
    return pa.array([a.tobytes() for a in arrays], pa.binary())
