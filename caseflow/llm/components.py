"""Connected components of a link graph that stays distributed: alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.session import ensure_checkpoint_dir


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the links of one task by a star for each component they form there, which connects the same nodes."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    nodes = [x for x in root if find(x) != x]
    for i in range(0, len(nodes), 100_000):
        part = nodes[i : i + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int64()), pa.array(map(find, part), pa.int64())], names=["u", "v"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)`` linked with another; the component is its smallest node.

    Links are long pairs in either direction; repeats and links of a node with itself do no harm.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b and a is not null and b is not null").select("a", "b")
    e = links.mapInArrow(_contracted, "u long, v long").distinct().checkpoint()
    while True:
        # Here v < u in every row; it is done when each u has one v that has none itself.
        ends = e.select(F.col("u").alias("x"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
            e.select("v", F.lit(0), F.lit(1)))
        open_ends = ends.groupBy("x").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
        if open_ends.where("below > 1 or below = 1 and above = 1").isEmpty():
            return e.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                e.select("v", "v").distinct())
        both = e.union(e.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        e = small.union(least).distinct().checkpoint()
