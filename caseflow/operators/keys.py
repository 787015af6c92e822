"""Intermediate tables that several plans of one run share, logs restricted to the keys in them, and partitions by size."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.session import work_root

ROWS_A_TASK = 1 << 18
BYTES_A_TASK = 1 << 23  # compressed, as shuffled
_PARTITIONS = "spark.sql.shuffle.partitions"
_JOINED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def gathered_by(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` with all rows of a ``key`` in one partition, so that grouping and windows by it need no further shuffle.

    ``rows`` is about the number of rows. The number of partitions follows it, so a task's memory does not.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_A_TASK)), key)


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """What runs inside shuffles ``rows`` rows in so many partitions that a task's memory does not grow with the tables.

    The session's own number is the least. Spark still joins small partitions, but not up to its usual size: well
    compressed rows would take many times that in memory. The session's settings hold again afterwards.
    """
    before = {k: spark.conf.get(k) for k in (_PARTITIONS, _JOINED_SIZE)}
    spark.conf.set(_PARTITIONS, str(max(int(before[_PARTITIONS]), -(-rows // ROWS_A_TASK))))
    spark.conf.set(_JOINED_SIZE, str(BYTES_A_TASK))
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def materialize(df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared work folder and read it from there.

    Each shared frame is computed once, a lost executor does not re-run the scans behind it, its readers load only
    the columns they need, and Spark knows its size when it chooses how to join it.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/shared/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def restrict(log: DataFrame, log_key: str, parents: DataFrame, key: str) -> DataFrame:
    """Rows of ``log`` whose ``log_key`` is a ``key`` of ``parents``; a log row stays single if a key is repeated."""
    keys = parents.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"))
    return log.join(keys, log[log_key] == keys["_key"], "left_semi")
