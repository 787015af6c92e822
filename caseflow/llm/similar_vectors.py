"""Near-duplicate vectors by binary codes of a random rotation, with correction factors.

The signs of a rotated vector are its code. Together with one stored factor a code gives an unbiased estimate of the
inner product with any other vector, and a bound of its error. Pairs are compared where they lie on the same side of
all hyperplanes in one of several random groups; the estimate leaves out those that cannot reach the threshold, and the
rest is computed exactly. No two groups share a hyperplane, so what one group misses the next finds as surely as any pair.
Equal vectors are compared as one, which stands for as many as there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.components import connected_components
from caseflow.llm.vectors import matrix, rotation, usable_vectors
from caseflow.session import ensure_checkpoint_dir

ROWS_A_BLOCK = 1024
PAIRS_AT_ONCE = 1 << 17


def _pairs(sizes: np.ndarray, halves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs within each run of rows; where a run has two halves, those across them."""
    begins = np.cumsum(sizes) - sizes
    row = np.arange(sizes.sum())
    of = np.repeat(np.arange(len(sizes)), sizes)
    whole = halves[of] < 0
    first = np.where(whole, row + 1, (begins + np.maximum(halves, 0))[of])
    n = np.where(whole | (row < first), (begins + sizes)[of] - first, 0)
    ends = np.cumsum(n)
    i = 0
    while i < len(row):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + PAIRS_AT_ONCE, "right")))
        m = n[i:j]
        yield np.repeat(row[i:j], m), np.repeat(first[i:j] - (np.cumsum(m) - m), m) + np.arange(m.sum())
        i = j


def link_similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                         threshold: float = 0.93, recall: float = 0.98, rows_a_bucket: int = 16, seed: int = 0) -> DataFrame:
    """One row for each row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Two rows link if their group is equal and not NULL and the cosine of their vectors, in double precision, is at least
    ``threshold``. ``recall`` is the share of pairs at just the threshold that are expected to be found; closer pairs are
    found more surely. ``component_id`` is the smallest id reachable by links, the own one included, and ``kept`` says
    that it is the own one. Vectors that are NULL, zero, of another length, or hold NULL or non-finite components link
    with nothing. Ids are taken to be unique, but rows may repeat as a whole; rows without an id link with nothing and have
    no component.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    every = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("g"), F.col(vector_col).cast("array<float>").alias("v"))
    rows = usable_vectors(every.where("id is not null and g is not null"), "v")
    rows = rows.groupBy("g", "v").agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies")).select("id", "g", "v", "copies").checkpoint()
    head = rows.select(F.size("v").alias("n")).first()
    dims = head.n if head else 1
    largest = rows.groupBy("g").count().agg(F.max("count")).first()[0] or 1
    same = 1 - math.acos(threshold) / math.pi  # a random hyperplane leaves two vectors at the threshold on one side so often
    width = max(0, min(int(math.log2(largest / rows_a_bucket)) if largest > rows_a_bucket else 0, 30))
    tables = max(1, math.ceil(math.log(1 - recall) / math.log(1 - same**width))) if width else 1
    planes = np.random.default_rng(seed).normal(size=(dims, tables * width)).astype(np.float32)
    turn = rotation(dims, seed)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sides = (matrix(batch.column(2)) @ planes > 0).reshape(batch.num_rows, tables, width)
                codes = (sides << np.arange(width)).sum(2).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.tolist(), pa.list_(pa.int32()))], names=["id", "g", "v", "copies", "codes"])

    kind = rows.schema["g"].dataType.simpleString()
    coded_rows = rows.mapInArrow(coded, f"id long, g {kind}, v array<float>, copies long, codes array<int>")
    dealt = coded_rows.select("id", "g", "v", "copies", "codes", F.posexplode("codes").alias("t", "code"))
    # A bucket with many rows is cut into blocks, and every two blocks meet in a task of their own.
    blocks = dealt.groupBy("g", "t", "code").agg(F.ceil(F.count("*") / ROWS_A_BLOCK).cast("int").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("id"), "n").cast("int")
    dealt = dealt.join(blocks, ["g", "t", "code"], "left").withColumn("n", F.coalesce("n", F.lit(1))).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).select(
        F.xxhash64("g", "t", "code", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
        F.when(F.col("own") == F.col("other"), -1).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("half"), "t", "id", "v", "copies", "codes")

    def linked(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Number of partners, and one link, of each row of whole buckets."""
        bucket, half, t, ids, copies = (rows[c].to_numpy() for c in ("bucket", "half", "t", "id", "copies"))
        x, codes = matrix(rows["v"].combine_chunks()), matrix(rows["codes"].combine_chunks())
        begins = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        sizes = np.diff(np.append(begins, len(bucket)))
        halves = np.where(half[begins] < 0, -1, np.add.reduceat((half == 0).astype(np.int64), begins))
        exact = x.astype(float)
        exact /= np.sqrt((exact**2).sum(1, keepdims=True))
        turned = exact.astype(np.float32) @ turn
        signs = np.where(turned > 0, np.float32(1), np.float32(-1))
        factor = np.abs(turned).sum(1)  # inner product of a vector with its own code
        error = 5 * np.sqrt(np.maximum(dims / factor**2 - 1, 0) / max(dims - 1, 1))
        count, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in _pairs(sizes, halves):
            estimate = np.einsum("ij,ij->i", signs[a], turned[b]) / factor[a]
            near = np.flatnonzero(estimate + error[a] >= threshold)
            a, b = a[near], b[near]
            fine = ids[a] != ids[b]
            earlier = (codes[a] == codes[b]) & (np.arange(codes.shape[1]) < t[a][:, None])  # found in that table already
            fine &= ~earlier.any(1)
            a, b = a[fine], b[fine]
            fine = np.einsum("ij,ij->i", exact[a], exact[b]) >= threshold
            a, b = a[fine], b[fine]
            np.add.at(count, a, copies[b])
            np.add.at(count, b, copies[a])
            while len(a):  # joins the trees of both ends
                ra, rb = root[a], root[b]
                while ((up := root[ra]) != ra).any():
                    ra = up
                while ((up := root[rb]) != rb).any():
                    rb = up
                apart = ra != rb
                a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
                np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while ((up := root[root]) != root).any():
            root = up
        hit = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(count[hit]), pa.array(ids[root[hit]])], names=["id", "n", "root"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held is not None else rows
            if held.num_rows:
                bucket = held["bucket"].to_numpy()
                whole = int(np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))[-1])
                if whole:  # the last bucket may go on in the next batch
                    yield from linked(held.slice(0, whole))
                    held = held.slice(whole)
        if held is not None and held.num_rows:
            yield from linked(held)

    found = (dealt.repartition("bucket").sortWithinPartitions("bucket", "half").mapInArrow(compare, "id long, n long, root long").checkpoint())
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    repeated = rows.where("copies > 1").select(F.col("g").alias("_g"), F.col("v").alias("_v"), F.col("id").alias("first"), "copies")
    out = every.join(repeated, (F.col("g") == F.col("_g")) & (F.col("v") == F.col("_v")), "left")
    first = F.when(F.col("id").isNotNull(), F.coalesce("first", "id"))
    out = out.select("id", first.alias("first"), F.when(F.col("id").isNotNull(), F.col("copies") - 1).alias("equal"))
    out = out.join(links.withColumnRenamed("id", "first"), "first", "left").join(groups, F.col("first") == F.col("node"), "left")
    component = F.coalesce("component", "first")
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce("equal", F.lit(0))
    return out.select(F.col("id").alias(id_col), n_links.cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))
