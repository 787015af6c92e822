"""Texts of an Arrow batch as flat byte arrays: words, hashes of words and of windows, without a loop over rows.

All hashes are 64-bit polynomial sums that are mixed at the end, the same in every task and run.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
_RANDOM = np.random.default_rng(7)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
LOWER_CODES = BYTE_CODES[_LOWER]
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD6E8FEB86659FD93


@lru_cache(maxsize=8)
def _powers_to(base: int, bits: int) -> np.ndarray:
    out = np.ones(1 << bits, np.uint64)
    for k in range(bits):
        out[1 << k : 2 << k] = out[: 1 << k] * np.uint64(pow(base, 1 << k, 2**64))
    return out


def _powers(base: int, n: int) -> np.ndarray:
    return _powers_to(base, max(n - 1, 1).bit_length())[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes, for rows on their way between tasks."""
    raw = pickle.dumps(arrays, protocol=5)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpacked(blob: bytes) -> tuple[np.ndarray, ...]:
    return pickle.loads(pa.decompress(memoryview(blob)[8:], int.from_bytes(blob[:8], "little"), codec="zstd", asbytes=True))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted values without repeats; a plain sort is faster here than numpy's hashing."""
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))] if len(x) else x


def gathered(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that start at ``begins``, one after the other."""
    ends = np.cumsum(sizes)
    out = np.empty(ends[-1] if len(ends) else 0, values.dtype)
    i = 0
    while i < len(sizes):  # in steps, as the places take eight bytes each
        done = ends[i] - sizes[i]
        j = max(i + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, "right")))
        own = sizes[i:j]
        out[done : ends[j - 1]] = values[np.repeat(begins[i:j] - (ends[i:j] - own), own) + np.arange(done, ends[j - 1])]
        i = j
    return out


def row_runs(batches: Iterator[pa.RecordBatch], most: int = 1000) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in smaller ones, so that what is made of them is small too."""
    for batch in batches:
        for a in range(0, batch.num_rows, most):
            yield batch.slice(a, most)


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (and the last one ends). NULL is empty."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    begins = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[begins[0] : begins[-1]], begins - begins[0]


def text_chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most`` bytes: number of the first text, bytes, beginnings."""
    data, begins = flat_texts(column)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(begins, begins[i] + most, "right")) - 1)
        yield i, data[begins[i] : begins[j]], begins[i : j + 1] - begins[i]
        i = j


def find_words(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each run of bytes other than white space, and the number of words before each text."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[begins] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    return starts, ends, np.searchsorted(starts, begins)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    inverse = pow(_BYTE_BASE, -1, 2**64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + CHUNK_BYTES, "right")))
        part = data[at : ends[j - 1]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * _powers(_BYTE_BASE, len(part)), out=total[1:])
        s, e = starts[i:j] - at, ends[i:j] - at
        out[i:j] = mixed((total[e] - total[s]) * _powers(inverse, len(part))[s] + (e - s).astype(np.uint64))
        i = j
    return out


def windows(codes: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each run of ``size`` consecutive codes that lies within one text."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_WINDOW_BASE, len(codes)), out=total[1:])
    sums = (total[size:] - total[:n]) * _powers(pow(_WINDOW_BASE, -1, 2**64), n)
    last = np.repeat(begins[1:], np.diff(begins))[:n] - size
    starts = np.flatnonzero(np.arange(n) <= last)
    return mixed(sums[starts]), starts


def grouped(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal hashes side by side, and where in it each group begins."""
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bits = np.uint64(max(len(hashes) - 1, 1).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    order = (np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)) & low).astype(np.int64)
    h = hashes[order]
    top = h >> bits
    clash = (h[1:] != h[:-1]) & (top[1:] == top[:-1])
    if clash.any():  # different hashes that agree in the bits sorted by
        these = np.flatnonzero(np.isin(top, top[1:][clash]))
        order[these] = order[these][np.argsort(h[these], kind="stable")]
        h = hashes[order]
    return order, np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1])))


def seen_earlier(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """True where the same hash also stands at a smaller place."""
    out = np.zeros(len(hashes), bool)
    if len(hashes):
        order, begins = grouped(hashes)
        place = places[order]
        first = np.minimum.reduceat(place, begins)
        out[order] = place > np.repeat(first, np.diff(np.append(begins, len(order))))
    return out
