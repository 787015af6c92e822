"""Language of texts by the nearest of several centroids per language of TF-IDF character n-gram vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.ngrams import characters, ngrams
from caseflow.llm.text_arrays import text_chunks

SIZES = (1, 2, 3)
BITS = 12
BYTES_AT_ONCE = 1 << 20


def _vectors(column: pa.Array) -> Iterator[np.ndarray]:
    """Damped counts of each text's n-grams, one row a text."""
    for _, data, begins in text_chunks(column, BYTES_AT_ONCE):
        codes, before = characters(data, begins)
        features = [ngrams(codes, size, BITS) for size in SIZES]
        for a in range(0, len(before) - 1, 512):
            edges = before[a : a + 513].tolist()
            counts = np.zeros((len(edges) - 1, 1 << BITS), np.float32)
            for row, i, j in zip(counts, edges[:-1], edges[1:], strict=True):
                for size, feature in zip(SIZES, features, strict=True):
                    if j - i >= size:
                        row += np.bincount(feature[i : j - size + 1], minlength=1 << BITS)
            yield np.log1p(counts)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _centroids(x: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means; it starts from the mean and then, again and again, from the text that fits worst."""
    centres = _unit(x.mean(0, keepdims=True))
    while len(centres) < min(k, len(x)):
        centres = np.concatenate((centres, x[[np.argmin((x @ centres.T).max(1))]]))
    for _ in range(8):
        near = (x @ centres.T).argmax(1)
        centres = np.stack([x[near == c].mean(0) if (near == c).any() else centres[c] for c in range(len(centres))])
        centres = _unit(centres)
    return centres


@dataclass
class LanguageModel:
    """``centroids`` (unit rows), the language of each, the rarity of each feature, and the least similarity seen."""

    languages: list[str]
    centroids: np.ndarray
    rarity: np.ndarray
    least: dict[str, float]

    def predict(self, docs: DataFrame, text_col: str = "text", unknown: str = "und") -> DataFrame:
        """``docs`` with ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``in_reach``. Columns so named go.

        ``in_reach`` is false where the text is farther from its language than 99.9 % of the texts learned from. Texts
        that are NULL or have no letter get ``unknown`` and 0, as all texts do if nothing was learned.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        docs = docs.drop(*[c for c in docs.columns if c.lower() in ("lang_pred", "score", "in_reach", "_letters")])
        place = docs.columns.index(text_col)
        docs = docs.withColumn("_letters", F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))

        def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            m = model.value
            for batch in batches:
                near, best = [np.zeros(0, np.int64)], [np.zeros(0)]
                for x in _vectors(batch.column(place)) if m.languages else ():
                    cosine = _unit(x * m.rarity) @ m.centroids.T
                    near.append(cosine.argmax(1))
                    best.append(cosine.max(1).astype(float))
                known = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False) & bool(m.languages)
                near, best = (np.concatenate(near), np.concatenate(best)) if m.languages else (np.zeros(len(known), int), np.zeros(len(known)))
                names = [m.languages[i] if k else unknown for i, k in zip(near.tolist(), known.tolist(), strict=True)]
                best = np.where(known, np.clip(best, 0, 1), 0.0)
                reach = [bool(k) and b >= m.least[n] for n, b, k in zip(names, best.tolist(), known.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(best), pa.array(reach, pa.bool_())],
                                                 names=[*batch.schema.names[:-1], "lang_pred", "score", "in_reach"])

        fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema[:-1])
        return docs.mapInArrow(predicted, f"{fields}, lang_pred string, score double, in_reach boolean")


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_rows: int = 6_000, centroids: int = 4) -> LanguageModel:
    """Learns ``centroids`` for each language from at most ``most_rows`` texts, those with the smallest hash.

    Rows whose text or language is NULL, or whose text has no letter, are left out.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).where(r"lang is not null and text rlike '\\p{L}'")
    hashed = rows.select(F.xxhash64("text", "lang").alias("h"))
    total = hashed.count()
    # A hash bound that some more than most_rows rows pass keeps texts out of the sort.
    share = min(1.0, (most_rows * 1.2 + 100) / max(total, 1))
    rows = rows.where(F.xxhash64("text", "lang") <= F.lit(int(-(2**63) + share * (2**64 - 1)) if share < 1 else 2**63 - 1))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blobs = [r.astype(np.float16).tobytes() for x in _vectors(batch.column(0)) for r in x]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(blobs, pa.binary())], names=["lang", "h", "vector"])

    sample = rows.withColumn("h", F.xxhash64("text", "lang")).mapInArrow(vectors, "lang string, h long, vector binary").orderBy("h", "lang").limit(most_rows).collect()
    if not sample:
        return LanguageModel([], np.zeros((0, 1 << BITS), np.float32), np.ones(1 << BITS, np.float32), {})
    x = np.stack([np.frombuffer(r.vector, np.float16) for r in sample]).astype(np.float32)
    rarity = np.log((1 + len(x)) / (1 + (x > 0).sum(0))).astype(np.float32) + np.float32(0.1)
    x = _unit(x * rarity)
    lang = np.array([r.lang for r in sample])
    names, centres, least = [], [], {}
    for name in sorted(set(lang.tolist())):
        own = x[lang == name]
        found = _centroids(own, centroids)
        names += [name] * len(found)
        centres.append(found)
        least[name] = float(np.quantile((own @ found.T).max(1), 0.001))
    return LanguageModel(names, np.concatenate(centres), rarity, least)
