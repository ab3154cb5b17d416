"""Words of whole text columns as NumPy arrays, without a Python object per word.

An Arrow text column is one run of UTF-8 bytes and a list of row offsets. Words
are found on those bytes, and each gets a 64-bit print of its bytes, so sets and
sequences of words are arithmetic on integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ODD = np.uint64(0x9E3779B97F4A7C15)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words that end only at ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words made of digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers so that any change of the input changes half of the bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its `rows + 1` offsets into them; a null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(column: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges with about `most` bytes of text each; a longer text gets a range of its own."""
    ends = utf8(column)[1][1:]
    first = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + most, "right")))
        yield first, last
        first = last


@dataclass
class Words:
    """Words of some rows: `prints` in text order, and row r's words are `prints[rows[r]:rows[r + 1]]`."""

    prints: np.ndarray
    rows: np.ndarray


def words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Find the words of each row, with A-Z in lower case."""
    data, offsets = utf8(column)
    low = np.zeros(len(data) + 8, np.uint8)
    np.take(LOWER, data, out=low[:len(data)])
    starts, ends = runs(word_bytes[low[:len(data)]], offsets)
    return Words(prints(low, starts, ends), np.searchsorted(starts, offsets))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; a run ends with its row."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    return starts, np.flatnonzero(inside & ~after) + 1


def prints(padded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit print of each byte range, read eight bytes at a time; `padded` has 8 spare bytes at its end."""
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    left = ends - starts
    keep = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    out = mix(left.astype(np.uint64) * ODD + (eight[starts] & keep[np.minimum(left, 8)]))
    todo = np.flatnonzero(left > 8)
    step = 8
    while len(todo):
        out[todo] = mix(out[todo] * ODD + (eight[starts[todo] + step] & keep[np.minimum(left[todo] - step, 8)]))
        step += 8
        todo = todo[left[todo] > step]
    return out
