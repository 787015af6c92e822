"""Removes passages of words that already stand earlier in the corpus.

First pass: a count-min sketch of all word windows, merged from partial sketches of every task, overestimates how often
each window occurs. Second pass: only windows that the sketch reports as repeated are grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.repeat_sketch import RepeatSketch
from caseflow.llm.repeats import Pieces, repeated_runs, runs_of, with_runs
from caseflow.llm.text_arrays import find_words, row_runs, text_chunks, windows, word_hashes

_NONE = np.zeros(0, np.uint8)


def _word_windows(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, number of the text and first word of each window."""
    for first, data, begins in text_chunks(column):
        starts, ends, before = find_words(data, begins)
        hashes, at = windows(word_hashes(data, starts, ends), before, size)
        doc = np.searchsorted(before, at, "right") - 1
        yield hashes, first + doc, at - before[doc]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 20,
                             sketch_bits: int = 28, sketch_depth: int = 2) -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_words``, ``n_removed`` and ``kept_text`` (words, single spaces).

    A word goes if a window of ``size`` words that covers it has the same words as one that starts earlier: in a row
    with a smaller id or further up in the same text. Windows are judged on the input. Words are runs of characters
    other than ASCII white space. NULL and empty texts have no words. Rows that share an id stand at the same place, so
    neither is earlier than the other; rows without an id are returned whole and make no others repeat. Windows are
    compared by 64-bit hashes.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("copy"),
                       F.col(text_col).cast("string").alias("text"))
    size_of = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    sketch = RepeatSketch(size_of / 6, sketch_bits, sketch_depth).fit(  # about six characters a word
        rows.select("text"), lambda batch: (w[0] for w in _word_windows(batch.column(0), size)))

    def scan(column: pa.Array) -> Iterator[Pieces]:
        for hashes, doc, start in _word_windows(column, size):
            keep = np.flatnonzero(sketch.may_repeat(hashes))
            yield Pieces(hashes[keep], doc[keep], start[keep], np.zeros(len(keep), np.int64), _NONE)

    def expand(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return pieces.key, np.arange(len(pieces.key)), pieces.start

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_runs(batches):
            total, removed, kept = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist(), strict=True):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                total.append(len(words))
                for a, b in reversed(runs_of(runs)):
                    del words[a:b]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "kept_text"])

    runs = repeated_runs(rows, size, scan, expand)
    out = with_runs(rows, runs).mapInArrow(cut, "id long, n_words long, n_removed long, kept_text string")
    return out.withColumnRenamed("id", id_col)
