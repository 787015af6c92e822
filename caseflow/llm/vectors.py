"""Embedding columns as matrices, and the seeded rotation that spreads what tells vectors apart over all dimensions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is not NULL, not all zero, without NULL or non-finite components, and of the commonest length."""
    v = F.col(vector_col)
    fine = df.where(v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0))
    length = fine.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size(v) == (length["n"] if length else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a column of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def rotation(dims: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))
    return (q * np.sign(np.diag(r))).astype(np.float32)
