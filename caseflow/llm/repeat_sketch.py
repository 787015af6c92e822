"""Count-min sketch over the hashes of a whole corpus that says which of them may occur more than once.

Every task counts its own rows; the partial counts are merged section by section. A count is never too small, so a hash
that does occur twice is always reported. The merged sketch has one bit a cell, for "two or more". Its width follows the
corpus up to a bound, ``depth * 2**most_bits / 8`` bytes; beyond that more hashes are reported, and the exact step after
it has more to do, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.llm.text_arrays import mixed, packed, unpacked

SECTION_BITS = 23
_SCHEMA = "section int, cells binary"


class RepeatSketch:
    """``depth`` rows of cells, at least twice ``expected`` in each, but at most ``2**most_bits``."""

    def __init__(self, expected: float, most_bits: int = 28, depth: int = 2):
        self.bits, self.depth = min(max(int(expected).bit_length() + 1, 16), most_bits), depth

    def cells(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        for row in range(self.depth):
            yield (mixed(hashes + np.uint64(row + 1)) >> np.uint64(64 - self.bits)) + np.uint64(row << self.bits)

    def fit(self, docs: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> RepeatSketch:
        """Counts what ``hashes_of`` yields for all batches of ``docs``."""
        wide = min(SECTION_BITS, self.bits)
        blocks = 1 << (wide - 16)
        cells_of = self.cells
        sections = (self.depth << self.bits) >> wide

        def rows(cells: list[np.ndarray]) -> pa.RecordBatch:
            """At most two of each cell: how many are in each block of 65,536, and the steps between their low 16 bits."""
            c = np.concatenate(cells)
            cells.clear()
            c.sort()
            keep = np.ones(len(c), bool)
            keep[2:] = c[2:] != c[:-2]
            c = c[keep]
            firsts_at = np.searchsorted(c, np.arange(sections * blocks, dtype=np.uint32) << np.uint32(16))
            counts = np.diff(firsts_at, append=len(c)).astype(np.uint32).reshape(sections, blocks)
            ends = np.concatenate(([0], np.cumsum(counts.sum(1, dtype=np.int64))))
            steps = np.diff(c.astype(np.uint16), prepend=np.uint16(0))
            low, high = steps.astype(np.uint8), (steps >> 8).astype(np.uint8)
            firsts = np.append(c, 0)[ends[:-1]].astype(np.uint16) - np.append(steps, 0)[ends[:-1]].astype(np.uint16)
            blobs = [packed(counts[s], firsts[s], low[ends[s] : ends[s + 1]], high[ends[s] : ends[s + 1]]) for s in range(sections)]
            return pa.RecordBatch.from_arrays(
                [pa.array(range(sections), pa.int32()), pa.array(blobs, pa.binary())], names=["section", "cells"])

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, n = [], 0
            for batch in batches:
                for hashes in hashes_of(batch):
                    for cells in cells_of(hashes):
                        held.append(cells.astype(np.uint32))
                        n += len(cells)
                    if n > 1 << 22:
                        yield rows(held)
                        held, n = [], 0
            if n:
                yield rows(held)

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            once: dict[int, np.ndarray] = {}
            for batch in batches:
                for section, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    counts, first, low, high = unpacked(cells.as_py())
                    steps = low.astype(np.uint16) | (high.astype(np.uint16) << 8)
                    at = (np.repeat(np.arange(blocks, dtype=np.int64), counts) << 16) | (np.cumsum(steps, dtype=np.uint16) + first)
                    seen = once.setdefault(section, np.zeros(1 << wide, np.uint8))
                    twice = at[1:][at[1:] == at[:-1]]
                    seen[at] = np.minimum(seen[at] + 1, 2)
                    seen[twice] = 2
            for section, seen in once.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([section], pa.int32()), pa.array([np.packbits(seen > 1).tobytes()], pa.binary())],
                    names=["section", "cells"])

        spark = docs.sparkSession
        merged = docs.mapInArrow(count, _SCHEMA).repartition(sections, "section").mapInArrow(merge, _SCHEMA)
        bits = np.zeros((self.depth << self.bits) >> 3, np.uint8)
        for row in merged.collect():
            part = np.frombuffer(row.cells, np.uint8)
            bits[row.section * len(part) : (row.section + 1) * len(part)] = part
        self._bits = spark.sparkContext.broadcast(bits)
        return self

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        out = np.ones(len(hashes), bool)
        bits = self._bits.value
        for cells in self.cells(hashes):
            out &= (bits[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8)) & 1 > 0
        return out
