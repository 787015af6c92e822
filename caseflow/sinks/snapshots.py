"""Publishing report results as replaceable table snapshots on plain Parquet.

Each publish writes to a new folder ``<root>/snapshots/<target>/<run_id>``; only after that write has
completed does a row in the append-only publish log mark it current. Readers resolve a target through the
log and read the folder of its latest published run, so they never see a half-written or mixed snapshot, and
an empty or failed run leaves the previous snapshot current.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PUBLISHED = "published"
SKIPPED_EMPTY = "skipped_empty"
FAILED = "failed"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("refreshed_at", T.TimestampNTZType()),
        T.StructField("path", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("sequence", T.LongType()),
    ]
)


@dataclass(frozen=True)
class PublishOutcome:
    target: str
    run_id: str
    status: str
    row_count: int | None
    refreshed_at: dt.datetime
    path: str | None
    error: str | None = None


def new_run_id(now: dt.datetime | None = None) -> str:
    """Sortable run id: the run time, then a random suffix."""
    now = now or dt.datetime.now()
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class SnapshotStore:
    """Snapshots of named targets under one root folder (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/publish_log"

    def snapshot_path(self, target: str, run_id: str) -> str:
        return f"{self.root}/snapshots/{target}/{run_id}"

    def record(self, outcome: PublishOutcome) -> None:
        """Log an outcome behind all earlier ones of its target, whatever the clock says."""
        newest = self.log().where(F.col("target") == F.lit(outcome.target)).agg(F.max("sequence")).first()[0]
        row = (
            outcome.target, outcome.run_id, outcome.status, outcome.row_count, outcome.refreshed_at,
            outcome.path, outcome.error, (newest or 0) + 1,
        )
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def try_record(self, outcome: PublishOutcome) -> None:
        """Log a failure; a log that cannot be written either must not stop the reports behind this one."""
        try:
            self.record(outcome)
        except Exception as exc:
            logging.getLogger(__name__).error("%s of %s was not logged: %s", outcome.status, outcome.target, exc)

    def publish(
        self,
        df: DataFrame,
        target: str,
        on_empty: str = "keep",
        run_id: str | None = None,
        refreshed_at: dt.datetime | None = None,
        partition_by: tuple[str, ...] = (),
    ) -> PublishOutcome:
        """Write ``df`` as a new snapshot of ``target`` and make it current unless it is empty and
        ``on_empty='keep'``. A failing write is logged as failed and the previous snapshot stays current."""
        if on_empty not in ("keep", "replace"):
            raise ValueError(f"on_empty must be 'keep' or 'replace', not {on_empty!r}")
        refreshed_at = refreshed_at or dt.datetime.now().replace(microsecond=0)
        run_id = run_id or new_run_id(refreshed_at)
        path = self.snapshot_path(target, run_id)
        try:
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            rows = self.spark.read.parquet(path).count()
        except Exception as exc:  # the outcome records the failure; the caller decides whether to go on
            outcome = PublishOutcome(target, run_id, FAILED, None, refreshed_at, None, str(exc))
            self.try_record(outcome)
            return outcome
        status = SKIPPED_EMPTY if rows == 0 and on_empty == "keep" else PUBLISHED
        outcome = PublishOutcome(target, run_id, status, rows, refreshed_at, path if status == PUBLISHED else None)
        try:
            self.record(outcome)
        except Exception as exc:  # readers find a snapshot only through the log, so this one was not published
            return PublishOutcome(target, run_id, FAILED, None, refreshed_at, None, str(exc))
        return outcome

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def published_paths(self, target: str, newest: int) -> list[str]:
        """Folders of the snapshots that were logged last, newest first; runs of equal sequence go by their id."""
        published = self.log().where((F.col("target") == F.lit(target)) & (F.col("status") == F.lit(PUBLISHED)))
        return [r.path for r in published.orderBy(F.coalesce("sequence", F.lit(0)).desc(), F.desc("run_id")).limit(newest).collect()]

    def current_path(self, target: str) -> str | None:
        return next(iter(self.published_paths(target, 1)), None)

    def current(self, target: str) -> DataFrame | None:
        """What a reader of ``target`` sees now, or None if it was never published."""
        path = self.current_path(target)
        return self.spark.read.parquet(path) if path else None
