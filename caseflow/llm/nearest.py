"""Approximate nearest neighbours by an adaptive scan over dimensions within probed lists.

Vectors are dealt to the list of their nearest centroid. A list holds its rotated vectors in blocks of columns, and a
scan adds up squared distances block by block. After each block a hypothesis test on the partial distance, scaled to all
dimensions, drops the candidates that are unlikely to come below the k-th best distance so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.vectors import matrix, rotation, usable_vectors

COLUMNS = 16
ROWS_A_SLICE = 8192


def _k_means(x: np.ndarray, k: int, seed: int) -> np.ndarray:
    centres = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
    for _ in range(10):
        near = ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)
        centres = np.stack([x[near == c].mean(0) if (near == c).any() else centres[c] for c in range(k)])
    return centres


def _probes_for(x: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many of the nearest lists hold the share ``recall`` of true neighbours, tried on the sample itself."""
    tried = x[: min(len(x), 256)]
    far = (x**2).sum(1) - 2 * tried @ x.T
    far[np.arange(len(tried)), np.arange(len(tried))] = np.inf
    near = np.argpartition(far, min(k, len(x) - 1) - 1, axis=1)[:, :k]
    home = ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)
    place = np.argsort(np.argsort((centres**2).sum(1) - 2 * tried @ centres.T, axis=1), axis=1)
    return int(np.quantile(np.take_along_axis(place, home[near], 1), recall, method="higher")) + 1


def _scan(q: np.ndarray, rotated_q: np.ndarray, x: np.ndarray, blocks: list[np.ndarray], skip: np.ndarray, k: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the k nearest vectors of a list, and their exact distances."""
    dims = len(q)
    first = np.arange(min(4 * k, len(x)))  # these set the first bound
    exact = lambda rows: np.sqrt(((x[rows].astype(float) - q) ** 2).sum(1))
    far = exact(first)
    far[skip[first]] = np.inf
    bound = np.partition(far, k - 1)[k - 1] if len(far) >= k else np.inf
    rest = np.arange(len(first), len(x))
    part = np.zeros(len(rest), np.float32)
    for i, block in enumerate(blocks):
        seen = min((i + 1) * COLUMNS, dims)
        part += ((block[:, rest] - rotated_q[i * COLUMNS : seen, None]) ** 2).sum(0)
        limit = bound * (1 + slack / np.sqrt(seen) * (seen < dims)) * np.sqrt(seen / dims) * (1 + 1e-5)
        keep = part <= limit**2
        rest, part = rest[keep], part[keep]
        if not len(rest):
            break
    rest = rest[~skip[rest]]
    rows, far = np.concatenate((first, rest)), np.concatenate((far, exact(rest)))
    best = np.flatnonzero(far <= (np.partition(far, k - 1)[k - 1] if len(far) > k else np.inf))  # ties stay
    best = best[np.isfinite(far[best])]
    return rows[best], far[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
                    sample_rows: int = 20_000, rows_a_list: int = 800, recall: float = 0.97, slack: float = 2.1, seed: int = 0) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the ``k`` nearest other rows of ``vectors``.

    ``score`` is the Euclidean distance of the original vectors in double precision; ties go to the smaller id. All rows
    are indexed. The centroids, and the number of lists to probe for ``recall``, are learned from at most
    ``sample_rows`` vectors. Vectors that are NULL, zero, of another length, or have NULL or non-finite components take
    no part, nor do rows without an id. A row is never its own neighbour. With ``k`` or fewer others, all are returned.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("v")).where("id is not null"), "v")
    asked = queries.select(F.col(id_col).cast("long").alias("id")).distinct()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).collect()
    schema = "query_id long, vec_id long, score double"
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total = rows.count()
    x = np.array([r.v for r in sample], np.float32)
    lists = max(1, min(total // rows_a_list, len(x) // 16))
    centres = _k_means(x, lists, seed)
    turn = rotation(x.shape[1], seed)
    least = _probes_for(x, centres, min(k, max(len(x) - 1, 1)), recall) if lists > 1 and len(x) > 1 else 1
    shared = spark.sparkContext.broadcast((centres, turn))

    def dealt(probes: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centres, _ = shared.value
            for batch in batches:
                if batch.num_rows:
                    near = np.argsort((centres**2).sum(1) - 2 * matrix(batch.column(1)) @ centres.T, axis=1, kind="stable")[:, :probes]
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32()))], names=["id", "v", "lists"])
        return run

    indexed = rows.mapInArrow(dealt(1), "id long, v array<float>, lists array<int>").select("id", "v", F.col("lists")[0].alias("list"))
    held = {r.list: r["count"] for r in indexed.groupBy("list").count().collect()}  # a row for each centroid
    fewest = np.cumsum(sorted(held.values()) if len(held) == lists else [0] * (lists - len(held)) + sorted(held.values()))
    probes = max(least, int(np.searchsorted(fewest, min(k + 1, total))) + 1)  # any so many lists hold enough vectors
    slices = spark.createDataFrame([(c, -(-n // ROWS_A_SLICE)) for c, n in held.items()], "list int, slices int")
    indexed = indexed.join(F.broadcast(slices), "list").withColumn("slice", F.pmod(F.xxhash64("id"), "slices").cast("int"))
    probing = (rows.join(asked, "id", "left_semi").mapInArrow(dealt(probes), "id long, v array<float>, lists array<int>")
               .select("id", "v", F.explode("lists").alias("list")).join(F.broadcast(slices), "list")
               .select("list", "id", "v", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")))

    def search(queries: pa.Table, own: pa.Table) -> pa.Table:
        found = [[], [], []]
        if queries.num_rows and own.num_rows:
            ids, x = own["id"].to_numpy(), matrix(own["v"].combine_chunks())
            turned = np.ascontiguousarray((x @ shared.value[1]).T)
            blocks = [turned[i : i + COLUMNS] for i in range(0, len(turned), COLUMNS)]
            q = matrix(queries["v"].combine_chunks())
            for query, a, b in zip(queries["id"].to_pylist(), q.astype(float), q @ shared.value[1], strict=True):
                at, far = _scan(a, b, x, blocks, ids == query, k, slack)
                found[0].append(np.full(len(at), query))
                found[1].append(ids[at])
                found[2].append(far)
        kinds = (np.int64, np.int64, float)
        return pa.table([pa.array(np.concatenate([np.zeros(0, t), *f]).astype(t)) for f, t in zip(found, kinds, strict=True)], names=["query_id", "vec_id", "score"])

    found = probing.select("list", "slice", "id", "v").groupBy("list", "slice").cogroup(
        indexed.select("list", "slice", "id", "v").groupBy("list", "slice")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
