"""Removes byte strings that already stand earlier in the corpus, found through sampled positions.

Carrying a hash for every byte would send many times the corpus through disk. Instead each window is represented by the
one of its ``size // 2`` byte grams with the smallest hash. Equal windows choose the same gram at the same place, so a
window can only repeat if its gram does. A sketch first drops grams that stand only once; the others are grouped by hash,
with the bytes around them, and from those bytes the windows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.repeat_sketch import RepeatSketch
from caseflow.llm.repeats import Pieces, repeated_runs, runs_of, with_runs
from caseflow.llm.text_arrays import BYTE_CODES, CHUNK_BYTES, gathered, row_runs, text_chunks, windows

_PLACE_BITS = 22


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[: len(values) - step], values[step:])
        reach += step
    return values


def _samples(data: np.ndarray, begins: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each run of windows with the same minimum: hash of the gram there, first window, number of windows."""
    gram = size // 2
    low = np.uint64((1 << _PLACE_BITS) - 1)
    last = np.repeat(begins[1:], np.diff(begins)) - size
    for a in range(0, len(data) - size + 1, CHUNK_BYTES):
        part = data[a : a + CHUNK_BYTES + size - 1]
        hashes, _ = windows(BYTE_CODES[part], np.array([0, len(part)]), gram)
        ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        minimum = (_sliding_minimum(ranked, size - gram + 1) & low).astype(np.int64)
        inside = np.flatnonzero(np.arange(a, a + len(minimum)) <= last[a : a + len(minimum)])
        at = minimum[inside]
        new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (inside[1:] != inside[:-1] + 1)))) if len(at) else at
        yield hashes[at[new]], inside[new] + a, np.diff(np.append(new, len(at)))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 100,
                          sketch_bits: int = 28, sketch_depth: int = 2) -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    A byte of the UTF-8 text goes if a string of ``size`` bytes that covers it also starts earlier: in a row with a
    smaller id or further up in the same text, overlaps included. Strings are judged on the input and never cross rows.
    ``n_spans`` counts the maximal removed runs. NULL and empty texts have no bytes. Rows that share an id stand at the
    same place; rows without an id are returned whole and make no others repeat. Strings are compared by 64-bit hashes.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("copy"),
                       F.col(text_col).cast("string").alias("text"))

    def sampled(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, begins in text_chunks(batch.column(0)):
            for hashes, _, _ in _samples(data, begins, size):
                yield hashes

    size_of = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sketch = RepeatSketch(size_of * 4 / size, sketch_bits, sketch_depth).fit(rows.select("text"), sampled)

    def scan(column: pa.Array) -> Iterator[Pieces]:
        for first, data, begins in text_chunks(column):
            for hashes, start, count in _samples(data, begins, size):
                keep = np.flatnonzero(sketch.may_repeat(hashes))
                start, length = start[keep], count[keep] + size - 1
                doc = np.searchsorted(begins, start, "right") - 1
                yield Pieces(hashes[keep], first + doc, start - begins[doc], length, gathered(data, start, length))

    def expand(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, piece, start = [], [], []
        begins = np.concatenate(([0], np.cumsum(pieces.length)))
        i = 0
        while i < len(pieces.key):
            j = max(i + 1, int(np.searchsorted(begins, begins[i] + CHUNK_BYTES, "right")) - 1)
            own = begins[i : j + 1] - begins[i]
            h, at = windows(BYTE_CODES[pieces.data[begins[i] : begins[j]]], own, size)
            of = np.searchsorted(own, at, "right") - 1
            hashes.append(h)
            piece.append(i + of)
            start.append(pieces.start[i + of] + at - own[of])
            i = j
        return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (hashes, piece, start))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_runs(batches):
            total, removed, spans, kept = [], [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist(), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                gone = runs_of(runs)
                edges = [0, *(x for run in gone for x in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                total.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                spans.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x, pa.int64()) for x in (total, removed, spans)), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    runs = repeated_runs(rows, size, scan, expand)
    out = with_runs(rows, runs).mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id_col)
