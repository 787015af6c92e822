"""A table keyed by one or more columns, kept current by micro-batch upserts on plain Parquet.

Each micro-batch writes only its changed rows, into its own ``batch_id`` partition, replacing that partition if
the batch is replayed after a failure; the streaming checkpoint guarantees every batch id is committed once.
Readers merge on read: per key, the row of the greatest batch id wins, and a row flagged ``_deleted`` removes
the key. The merge is one ``groupBy`` on the key with a map-side partial ``max_by``.

``compact`` folds all changes so far into a base. A base counts only once it is completely written, and says up to which
batch it goes: readers open the newest one and the changes behind it. Batches that arrive meanwhile have greater ids and
are merged on read as before, and after a stop half-way the unfinished base is never looked at.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch_id"
DELETED = "_deleted"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.columns = list(columns)
        self._written: dict[str, int] = {}  # folders that this object made, and the last batch in each
        self._replaced: list[str] = []

    @property
    def changes_path(self) -> str:
        return f"{self.path}/changes"

    @property
    def columns_path(self) -> str:
        return f"{self.path}/columns"

    def upsert(self, rows: DataFrame, batch_id: int, deleted: DataFrame | None = None) -> None:
        """Record new values for the keys in ``rows`` and removals for the keys in ``deleted``."""
        out = rows.select(*self.columns).withColumn(DELETED, F.lit(False))
        if deleted is not None:
            gone = deleted.select(*self.keys)
            for c in self.columns:
                if c not in self.keys:
                    gone = gone.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
            out = out.unionByName(gone.select(*self.columns).withColumn(DELETED, F.lit(True)))
        if batch_id == 0:  # readers learn the columns from here as long as no batch has had rows
            out.limit(0).write.mode("overwrite").parquet(self.columns_path)
        (
            out.withColumn(BATCH, F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.changes_path)
        )
        self._written[f"{self.changes_path}/{BATCH}={int(batch_id)}"] = int(batch_id)

    def _folders(self, parent: str, marker: str = "") -> list[str]:
        """Names of the folders in ``parent`` that hold a file ``marker``; none if it does not exist."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        fs = path(parent).getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(path(parent)):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(path(parent)) if s.isDirectory()]
        return [n for n in names if not marker or fs.exists(path(f"{parent}/{n}/{marker}"))]

    def _base(self) -> tuple[int, str | None]:
        """Last batch in the newest complete base, and its folder; -1 and None without one."""
        names = self._folders(f"{self.path}/bases", "_SUCCESS")
        newest = max(names, key=lambda n: (int(n.split("-")[0]), n), default=None)
        return (int(newest.split("-")[0]), f"{self.path}/bases/{newest}") if newest else (-1, None)

    def _batches(self, after: int) -> list[int]:
        ids = (int(n.split("=")[1]) for n in self._folders(self.changes_path) if n.startswith(f"{BATCH}="))
        return sorted(i for i in ids if i > after)

    def read(self) -> DataFrame:
        """The current rows: the latest change per key, without removed keys."""
        upto, base = self._base()
        return self._merged(base, self._batches(upto))

    def _merged(self, base: str | None, batches: list[int]) -> DataFrame:
        fields = self.spark.read.parquet(self.columns_path).schema.fields  # the last one flags removed keys
        values = [f.name for f in fields[:-1]]
        schema = T.StructType([*fields, T.StructField(BATCH, T.LongType())])
        if batches:
            paths = [f"{self.changes_path}/{BATCH}={i}" for i in batches]
            changes = self.spark.read.schema(schema).option("basePath", self.changes_path).parquet(*paths)
        else:
            changes = self.spark.createDataFrame([], schema)
        latest = F.max_by(F.struct(*[F.col(c) for c in values], F.col(DELETED)), F.col(BATCH))
        cur = changes.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(self.keys)]).agg(latest.alias("_row"))
        live = cur.where(~F.col(f"_row.{DELETED}")).select(*[F.col(f"_row.{c}").alias(c) for c in values])
        if not base:
            return live
        rows = self.spark.read.schema(T.StructType(fields[:-1])).parquet(base)
        changed = [rows[k].eqNullSafe(cur[f"_k{i}"]) for i, k in enumerate(self.keys)]
        return rows.join(cur, changed, "left_anti").unionByName(live)

    def compact(self) -> None:
        """Folds all changes so far into a new base; without new changes nothing happens.

        Folders that a base replaces stay until the next compaction, so that readers who opened them can finish. Only
        those that this object wrote are removed then; others are merely no longer read.
        """
        upto, base = self._base()
        batches = self._batches(upto)
        if not batches:
            return
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        for folder in self._replaced:
            path(folder).getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path(folder), True)
        target = f"{self.path}/bases/{batches[-1]}-{uuid.uuid4().hex}"
        self._merged(base, batches).write.parquet(target)
        self._replaced = [f for f, last in self._written.items() if last <= batches[-1]]
        self._written = {f: last for f, last in self._written.items() if last > batches[-1]} | {target: batches[-1]}
