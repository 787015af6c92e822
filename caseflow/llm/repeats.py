"""Finds every place of a corpus where a run of units (words or bytes) stands that also starts earlier.

Earlier means: in a row with a smaller id, or further up in the same text. ``scan`` turns texts into pieces that may
repeat, ``expand`` turns pieces into window hashes. Each task settles what repeats among its own rows and sends on only
the first of each, so one passage in a third of all rows costs a row per task, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.text_arrays import gathered, packed, seen_earlier, unpacked

HELD_WINDOWS = 1 << 22
SETTLED_AT_ONCE = 1 << 21  # pieces and their bytes
_SHIPPED = "part int, known int, held binary"


@dataclass
class Pieces:
    """Parts of texts: hash they are dealt by, number of their text, first unit, and bytes (none if the hash is all)."""

    key: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray
    data: np.ndarray

    @staticmethod
    def joined(parts: list[Pieces]) -> Pieces:
        return Pieces(*(np.concatenate([getattr(p, k) for p in parts]) for k in Pieces.__dataclass_fields__))

    def take(self, which: np.ndarray) -> Pieces:
        n = self.length[which]
        begins = np.cumsum(self.length) - self.length
        return Pieces(self.key[which], self.doc[which], self.start[which], n, gathered(self.data, begins[which], n))


Expand = Callable[[Pieces], tuple[np.ndarray, np.ndarray, np.ndarray]]


def merged_runs(runs: np.ndarray) -> np.ndarray:
    """Sorted (begin, end) rows that neither overlap nor touch."""
    runs = runs[np.argsort(runs[:, 0])]
    reach = np.maximum.accumulate(runs[:, 1])
    begins = np.flatnonzero(np.concatenate(([True], runs[1:, 0] > reach[:-1]))) if len(runs) else np.zeros(0, np.int64)
    return np.stack([runs[begins, 0], reach[np.append(begins[1:], len(runs)) - 1]], 1) if len(runs) else runs


def _run_blobs(ids: np.ndarray, copies: np.ndarray, runs: np.ndarray, parts: int) -> tuple[list[int], list[bytes]]:
    """Runs packed by the part that their text belongs to."""
    doc = runs[:, 0] >> 32
    part = (copies[doc] ^ ids[doc]) % parts
    order = np.argsort(part, kind="stable")
    doc, part, begin = doc[order], part[order], (runs[order, 0] & 0xFFFFFFFF).astype(np.uint32)
    length = (runs[order, 1] - runs[order, 0]).astype(np.uint32)
    edges = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))).tolist() + [len(part)]
    return [int(part[a]) for a in edges[:-1]], [packed(ids[doc[a:b]], copies[doc[a:b]], begin[a:b], length[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def repeated_runs(docs: DataFrame, size: int, scan: Callable[[pa.Array], Iterator[Pieces]], expand: Expand) -> DataFrame:
    """``id, copy, runs`` of each text of ``docs(id, copy, text)`` that has a repeated window of ``size`` units.

    ``runs`` is a binary array of int64 pairs (first unit, unit after the last), in order. Rows without an id take no part.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = 4 * parts  # smaller pieces that are settled one after the other

    def settle(ids: np.ndarray, copies: np.ndarray, pieces: Pieces) -> tuple[tuple[list[int], list[bytes]], Pieces]:
        """Runs known to stand earlier among these pieces, and the pieces that hold a first one.

        Equal windows lie in pieces with the same key, so the keys are settled in turns, each with a share of the memory.
        """
        rank = np.unique(ids, return_inverse=True)[1].astype(np.int64)
        first, runs = np.zeros(len(pieces.key), bool), []
        turns = 1 + (len(pieces.key) + len(pieces.data)) // SETTLED_AT_ONCE
        turn = (pieces.key >> np.uint64(32)) % np.uint64(turns)
        for t in range(turns):
            these = np.flatnonzero(turn == t)
            hashes, piece, start = expand(pieces.take(these))
            piece = these[piece]
            doc = pieces.doc[piece].astype(np.int64)
            later = seen_earlier(hashes, (rank[doc] << 32) | start)
            first[piece[~later]] = True
            place = (doc[later] << 32) | start[later]
            runs.append(merged_runs(np.stack([place, place + size], 1)))
        runs = merged_runs(np.concatenate(runs))
        return _run_blobs(ids, copies, runs, parts) if len(runs) else ([], []), pieces.take(np.flatnonzero(first))

    def shipped(ids: np.ndarray, copies: np.ndarray, held: list[Pieces]) -> Iterator[pa.RecordBatch]:
        joined = Pieces.joined(held)
        held.clear()
        (to, blobs), pieces = settle(ids, copies, joined)
        del joined
        names = ["part", "known", "held"]
        yield pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), pa.array(to, pa.int32()), pa.array(blobs, pa.binary())], names=names)
        share = (pieces.key % np.uint64(shares)).astype(np.int32)
        order = np.argsort(share, kind="stable")
        pieces, share = pieces.take(order), share[order]
        edges = np.append(np.flatnonzero(np.concatenate(([True], share[1:] != share[:-1]))), len(share)) if len(share) else np.zeros(1, int)
        ends = np.concatenate(([0], np.cumsum(pieces.length)))
        blobs = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            used, doc = np.unique(pieces.doc[a:b], return_inverse=True)
            steps = [np.diff(x.astype(np.int32), prepend=np.int32(0)) for x in (doc, pieces.start[a:b])]
            blobs.append(packed(ids[used], copies[used], *steps, pieces.key[a:b], pieces.length[a:b].astype(np.uint16), pieces.data[ends[a] : ends[b]]))
        yield pa.RecordBatch.from_arrays([pa.array(share[edges[:-1]], pa.int32()), pa.nulls(len(blobs), pa.int32()), pa.array(blobs, pa.binary())], names=names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, copies, held, n, docs_before = [], [], [], 0, 0
        for batch in batches:
            ids.append(batch.column(0).to_numpy(zero_copy_only=False))
            copies.append(batch.column(1).to_numpy(zero_copy_only=False))
            for pieces in scan(batch.column(2)):
                if len(pieces.key):
                    pieces.doc = pieces.doc + docs_before
                    held.append(pieces)
                    n += max(len(pieces.key), len(pieces.data) // 4)
                if n > HELD_WINDOWS:
                    yield from shipped(np.concatenate(ids), np.concatenate(copies), held)
                    held, n = [], 0
            docs_before += batch.num_rows
            if not held:
                ids, copies, docs_before = [], [], 0
        if held:
            yield from shipped(np.concatenate(ids), np.concatenate(copies), held)

    def settled(blobs: list[bytes]) -> pa.RecordBatch:
        ids, copies, held, before = [], [], [], 0
        for a, b, doc, start, key, length, data in map(unpacked, blobs):
            held.append(Pieces(key, np.cumsum(doc) + before, np.cumsum(start), length.astype(np.int64), data))
            ids.append(a)
            copies.append(b)
            before += len(a)
        (to, found), _ = settle(np.concatenate(ids), np.concatenate(copies), Pieces.joined(held))
        return pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), pa.array(found, pa.binary())], names=["part", "held"])

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for known, blobs in _by_part(batches):
            if known is None:
                yield settled(blobs)
            else:
                yield pa.RecordBatch.from_arrays([pa.array([known] * len(blobs), pa.int32()), pa.array(blobs, pa.binary())], names=["part", "held"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, blobs in _by_part(batches):
            ids, copies, begin, length = (np.concatenate(x) for x in zip(*map(unpacked, blobs), strict=True))
            order = np.lexsort((copies, ids))
            ids, copies, begin = ids[order], copies[order], begin[order].astype(np.int64)
            new = np.concatenate(([True], (ids[1:] != ids[:-1]) | (copies[1:] != copies[:-1])))
            first, place = np.flatnonzero(new), ((np.cumsum(new) - 1) << 32) + begin
            runs = merged_runs(np.stack([place, place + length[order]], 1))
            edges = np.searchsorted(runs[:, 0] >> 32, np.arange(len(first) + 1))
            runs -= (runs[:, :1] >> 32) << 32
            out = [runs[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(copies[first]), pa.array(out, pa.binary())], names=["id", "copy", "runs"])

    found = (docs.where(F.col("id").isNotNull()).mapInArrow(send, _SHIPPED)
             .repartition("part").sortWithinPartitions("part", "known").mapInArrow(receive, "part int, held binary"))
    return found.repartition("part").sortWithinPartitions("part").mapInArrow(gather, "id long, copy long, runs binary")


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[bytes]]]:
    """Blobs of each run of rows that agree in all columns but the last, with the value of the last of those."""
    part, blobs = None, []
    for batch in batches:
        for *p, blob in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if p != part and blobs:
                yield part[-1], blobs
                blobs = []
            part = p
            blobs.append(blob)
    if blobs:
        yield part[-1], blobs


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Each row of ``docs`` with the runs found for it (NULL if none)."""
    return docs.join(runs.withColumnsRenamed({"id": "_id", "copy": "_copy"}),
                     (F.col("id") == F.col("_id")) & (F.col("copy") == F.col("_copy")), "left").drop("_id", "_copy")


def runs_of(blob: bytes | None) -> list[list[int]]:
    """The runs of one text, in order."""
    return np.frombuffer(blob or b"", np.int64).reshape(-1, 2).tolist()
