"""Words and fingerprints of whole Arrow text columns, without a Python loop over words.

A word is a run of bytes other than space and the control characters 9 to 13.
Its fingerprint is a 64-bit polynomial hash, taken from running sums over the
column's bytes, so its cost does not depend on how many words there are.
Null texts read as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18  # arrays made for a block take some 50 times that, and Python workers hold on to it
BASE = 0x9E3779B97F4A7C15
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * U(BASE))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions below ``n``."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            step = np.full(size, base, np.uint64)
            step[0] = 1
            _powers[k] = np.multiply.accumulate(step)
    return _powers[0][:n], _powers[1][:n]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``size`` bytes (one row at least).

    Yields first row, end row, the rows' bytes and their offsets in these.
    """
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def running_hash(data: np.ndarray, values: np.ndarray = LOWER_VALUES) -> np.ndarray:
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data))[0], out=out[1:])
    return out


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of each span of bytes, the same wherever the span stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    return mix((running[ends] - running[starts]) * powers(int(starts[-1]) + 1)[1][starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and where each row's words begin among them."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~IS_SPACE[data]
    begins, closes = inside.copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-1]
    closes &= ~inside[1:]
    edges = offsets[:-1]
    begins[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    if len(data):
        closes[edges] = inside[edges]
    # An empty row's edge is the next row's first byte, or the end of the data.
    starts, ends = np.flatnonzero(begins[:-1]), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words with A-Z lower-cased, and each row's place among them."""
    starts, ends, rows = word_spans(data, offsets)
    return span_hashes(running_hash(data), starts, ends), rows


def word_counts(column: pa.Array) -> np.ndarray:
    found = [np.diff(word_spans(data, offsets)[2]) for _, _, data, offsets in blocks(column)]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of many ranges one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
