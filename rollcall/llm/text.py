"""Words and word hashes of whole Arrow string columns, as numpy arrays.

A column is processed in slices of consecutive rows of about a megabyte, so
memory does not depend on the batch. Offsets are byte positions in the
column's data buffer; row i of a slice is ``data[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Data and offsets of a string column; nulls count as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, ends, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8), offsets.astype(np.int64)


def slices(offsets: np.ndarray, size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows of at most ``size`` bytes; a longer row stands alone."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = min(rows, max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1))
        yield low, high
        low = high


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each row (one more than rows)."""
    base = int(offsets[0])
    inside = ~separators[data[base : offsets[-1]]]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1] - base
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    starts[cuts], ends[cuts - 1] = inside[cuts], inside[cuts - 1]  # no word runs on into the next row
    first = np.flatnonzero(starts) + base
    return first, np.flatnonzero(ends) + (base + 1), np.searchsorted(first, offsets)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hash of each word's bytes; ``fold`` takes A-Z as a-z.

    Differences of running sums of byte value times power of a base, so the
    cost does not depend on how long words are.
    """
    out = np.empty(len(starts), np.uint64)
    table, low = _FOLDED if fold else _BYTES, 0
    while low < len(starts):
        a = int(starts[low])
        high = max(low + 1, int(np.searchsorted(ends, a + SLICE, "right")))
        b = int(ends[high - 1])
        up, down = _power(b - a)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(table[data[a:b]] * up[: b - a], out=sums[1:])
        here = starts[low:high] - a
        out[low:high] = (sums[ends[low:high] - a] - sums[here]) * down[here]
        low = high
    return mixed(out)


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE + 4096)
        for i, x in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, x, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(32))


def grams(words_hashed: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, one per start; runs may cross rows."""
    count = max(0, len(words_hashed) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n if count else 0):
        out = out * np.uint64(_BASE) + words_hashed[i : i + count]
    return mixed(out)
