"""Small NumPy helpers that tasks use on the text of one document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(30))) * MIX
    return values ^ (values >> np.uint64(29))


def distinct(values: np.ndarray) -> np.ndarray:
    """Different values in order.  Sorting is some ten times as fast as the hash table of ``np.unique``."""
    ordered = np.sort(values)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))] if len(ordered) else ordered


def run_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of every run of ``k`` neighbouring values, built by doubling."""
    count = len(values) - k + 1
    if count < 1:
        return np.empty(0, np.uint64)
    part, width, factor = values.astype(np.uint64), 1, int(BASE)
    result, done = None, 0
    while True:
        if k & width:
            tail = part[done:]
            result = tail if result is None else result[:len(tail)] * np.uint64(factor) + tail
            done += width
        if done == k:
            return scramble(result[:count])
        part = part[:-width] * np.uint64(factor) + part[width:]
        factor, width = factor * factor % 2**64, 2 * width


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Different positions of the least hashes of all windows, in order."""
    at = window_argmin(hashes, window)
    return at[np.flatnonzero(np.diff(at, prepend=-1))].astype(np.int64)


def window_argmin(hashes: np.ndarray, window: int) -> np.ndarray:
    """Position of the least hash of each window, the rightmost among equals.

    Fewer hashes than a window count as one window.
    """
    window = min(window, len(hashes))
    if window < 1:
        return np.empty(0, np.int32)
    least, at, width = hashes, np.arange(len(hashes), dtype=np.int32), 1

    def later(step: int) -> tuple[np.ndarray, np.ndarray]:
        left, right = least[:-step], least[step:]
        return np.minimum(left, right), np.where(right <= left, at[step:], at[:-step])

    while 2 * width <= window:
        least, at = later(width)
        width *= 2
    if width < window:
        least, at = later(window - width)
    return at


_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, up to ``size`` of them."""
    if len(_POWERS[0]) < size:
        size = 1 << size.bit_length()
        for i, base in enumerate((BASE, _INVERSE)):
            with np.errstate(over="ignore"):
                _POWERS[i] = np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(size - 1, base, np.uint64), dtype=np.uint64)))
    return _POWERS


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start up to its end."""
    up, down = _powers(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], dtype=np.uint64)))
    return scramble((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of an UTF-8 text; ASCII white space parts words, ASCII case is ignored."""
    data = np.frombuffer(text.lower(), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    inside = np.concatenate(([False], ~_SPACES[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return span_hashes(data, edges[::2], edges[1::2])


def word_shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run."""
    hashes = word_hashes(text)
    if 0 < len(hashes) < words:
        return run_hashes(hashes, len(hashes)) + np.uint64(len(hashes))
    return distinct(run_hashes(hashes, words))


def texts_of(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut batches, so that a task holds few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def even_batches(batches: Iterator[pa.RecordBatch], texts: list[int], rows: int, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches to at most ``rows`` rows with ``size`` bytes in the columns ``texts``; a longer row comes alone."""
    for batch in batches:
        ends = np.cumsum(sum(pc.binary_length(batch.column(i)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for i in texts))
        start = 0
        while start < batch.num_rows:
            full = int(np.searchsorted(ends, size + (ends[start - 1] if start else 0), "right"))
            end = max(start + 1, min(full, start + rows))
            yield batch.slice(start, end - start)
            start = end
