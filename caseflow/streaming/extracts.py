"""Tells whether the files that a resumed job has read before are still the ones in its input folder.

A stream reads each file once and keeps what it has counted. That holds while files are only added. Rows of a file that
was replaced, renamed or removed cannot be taken back from the state, so the job then has to start over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

FILE = ["path", "modificationTime", "length"]
SEEN_SCHEMA = "start int, path string, modificationTime timestamp, length long, lookup boolean"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def state_of_extract(spark: SparkSession, state: str, streamed: Sequence[str], lookups: Sequence[str] = ()) -> str:
    """The folder under ``state`` that belongs to the files now at ``streamed`` and ``lookups``.

    It stays the same while files are only added to ``streamed``. It is a new, empty one if a file seen before is gone or
    has another size or time, and if anything at all changed in ``lookups``, which a job reads whole with each batch.
    """
    def listed(paths: Sequence[str], lookup: bool) -> DataFrame:
        files = spark.read.format("binaryFile").load(list(paths)).select(*FILE)  # without their content
        return files.withColumn("lookup", F.lit(lookup))

    now = listed(streamed, False)
    if lookups:
        now = now.union(listed(lookups, True))
    seen = read_or_empty(spark, f"{state}/files", SEEN_SCHEMA)
    start = seen.agg(F.max("start")).first()[0]
    known = seen.where(F.col("start") == start)
    new = now.join(known, FILE, "left_anti")
    if start is None:
        start = 0
    elif not known.join(now, FILE, "left_anti").isEmpty() or not new.where("lookup").isEmpty():
        start, new = start + 1, now
    if not new.isEmpty():
        new.select(F.lit(start).alias("start"), *FILE, "lookup").write.mode("append").parquet(f"{state}/files")
    return f"{state}/{start}"
