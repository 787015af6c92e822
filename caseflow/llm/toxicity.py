"""Toxicity scores from a linear classifier on character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.ngrams import characters, ngrams
from caseflow.llm.text_arrays import distinct, text_chunks
from caseflow.session import ensure_checkpoint_dir

SIZES = (4, 5, 6)
BITS = 21
BYTES_AT_ONCE = 1 << 19
STRONG = 15.1  # chi-squared that one n-gram in 10,000 exceeds by chance
_SECTIONS = 32


def _held(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Number of the first text and of texts, then text and feature of each distinct n-gram (of the wanted ones, if given)."""
    for first, data, begins in text_chunks(column, BYTES_AT_ONCE):
        codes, before = characters(data, begins)
        found = []
        for size in SIZES:
            feature = ngrams(codes, size, BITS)
            at = np.flatnonzero(wanted[feature]) if wanted is not None else np.arange(len(feature))
            doc = np.searchsorted(before, at, "right") - 1 if wanted is not None else np.repeat(np.arange(len(before) - 1), np.diff(before))[at]
            inside = at + size <= before[doc + 1]
            found.append((doc[inside] << BITS) | feature[at[inside]].astype(np.int64))
        pairs = distinct(np.concatenate(found))
        yield first, len(begins) - 1, pairs >> BITS, pairs & ((1 << BITS) - 1)


@dataclass
class ToxicityModel:
    """``weights`` by hashed n-gram (mostly 0) and the intercept of the log-odds."""

    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with ``score``: the probability (0 to 1) that the whole text is toxic. An input column of that name goes.

        NULL and empty texts score as a text without any known n-gram.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        docs = docs.drop(*[c for c in docs.columns if c.lower() == "score"])
        place = docs.columns.index(text_col)

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, intercept = model.value.weights, model.value.intercept
            for batch in batches:
                odds = np.full(batch.num_rows, intercept)
                for first, n, doc, feature in _held(batch.column(place), weights != 0):
                    odds[first : first + n] += np.bincount(doc, weights[feature], n)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))], names=[*batch.schema.names, "score"])

        fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
        return docs.mapInArrow(scored, f"{fields}, score double")


def _counts(sample: DataFrame) -> np.ndarray:
    """How many clean (row 0) and toxic texts hold each feature."""
    schema = "section int, counts binary"

    def rows(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.int32()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
                                          names=["section", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 << BITS, np.int32)
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for first, n, doc, feature in _held(batch.column(0)):
                np.add.at(total, (toxic[first : first + n].astype(np.int64)[doc] << BITS) | feature, np.int32(1))
        yield rows(dict(enumerate(np.split(total, _SECTIONS))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for section, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts[section] = counts.get(section, 0) + np.frombuffer(blob, np.int32)
        if counts:
            yield rows(counts)

    out = np.zeros((_SECTIONS, (2 << BITS) // _SECTIONS), np.int32)
    for row in sample.mapInArrow(count, schema).repartition(_SECTIONS, "section").mapInArrow(merge, schema).collect():
        out[row.section] = np.frombuffer(row.counts, np.int32)
    return out.reshape(2, -1)


def _fit(doc: np.ndarray, feature: np.ndarray, ratio: np.ndarray, toxic: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps; text ``doc[i]`` holds ``feature[i]``, whose value is its ratio."""
    n, k = len(toxic), len(ratio)
    # A bound of each coordinate's curvature lets rare features take long steps; the intercept is the last coordinate.
    width = np.bincount(doc, np.abs(ratio)[feature], n) + 1
    step = 1 / (np.append(np.abs(ratio) * np.bincount(feature, width[doc], k), width.sum()) / 4 + np.append(np.full(k, penalty), 0) + 1e-9)
    w = last = np.zeros(k + 1)
    for t in range(250):
        ahead = w + t / (t + 3) * (w - last)
        odds = np.bincount(doc, (ratio * ahead[:k])[feature], n) + ahead[k]
        error = 1 / (1 + np.exp(-np.clip(odds, -500, 500))) - toxic
        slope = np.append(ratio * np.bincount(feature, error[doc], k) + penalty * ahead[:k], error.sum())
        last, w = w, ahead - step * slope
    return w[:k] * ratio, w[k]


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   most_rows: int = 20_000, penalty: float = 1.0) -> ToxicityModel:
    """Learns from the texts of ``docs`` that ``labels(id, label)`` marks 0 or 1, from at most ``most_rows`` of them.

    Features are all n-grams that stand in three texts or more and are clearly more common in one class than in the other.
    If more rows are labelled, those with the smallest hash of their id are used. Rows with a NULL id or label, and
    labels of missing texts, are left out. With no label 1 or no label 0 every text gets the share of label 1.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")).where("_id is not null and _toxic in (0, 1)")
    marked = marked.orderBy(F.xxhash64("_id"), "_id", "_toxic").limit(most_rows)  # the limit bounds the broadcast
    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(marked), "_id").select("text", "_toxic").checkpoint()
    clean, toxic = _counts(sample)
    held = {r["_toxic"]: r["count"] for r in sample.groupBy("_toxic").count().collect()}
    n0, n1 = held.get(0, 0), held.get(1, 0)
    none = ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log((n1 + 0.01) / (n0 + 0.99))))
    if not n0 or not n1:
        return none
    share = (clean + toxic) * (n1 / (n0 + n1))
    strength = np.where(clean + toxic > 2, (toxic - share) ** 2 / np.maximum(share * (1 - n1 / (n0 + n1)), 0.1), 0)
    ratio = np.log(((toxic + 1.0) / (n1 + 2)) / ((clean + 1.0) / (n0 + 2)))
    strength[np.abs(ratio) < 1] = 0  # about as common in either
    chosen = np.flatnonzero(strength > STRONG)
    ratio = ratio[chosen]
    number = np.full(1 << BITS, -1, np.int32)
    number[chosen] = np.arange(len(chosen))
    table = docs.sparkSession.sparkContext.broadcast(number)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, doc, feature in _held(batch.column(0), table.value >= 0):
                found = np.split(table.value[feature], np.searchsorted(doc, np.arange(1, n)))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, n), pa.array([f.tobytes() for f in found], pa.binary())],
                                                 names=["toxic", "features"])

    fitted = sample.mapInArrow(rows, "toxic int, features binary").collect()  # at most most_rows rows
    found = [np.frombuffer(r.features, np.int32) for r in fitted]
    doc = np.repeat(np.arange(len(found)), [len(f) for f in found])
    weights, intercept = _fit(doc, np.concatenate(found), ratio, np.array([r.toxic for r in fitted], float), penalty)
    none.weights[chosen] = weights
    return ToxicityModel(none.weights, float(intercept))
