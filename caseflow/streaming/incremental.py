"""Incremental refresh of the case detail snapshot.

Instead of rebuilding the month every hour, each run

1. drains every input stream (``trigger(availableNow=True)``) and records the keys its new rows touch, per
   stream and batch, in a touched-keys table; the streams' checkpoints make each row count once;
2. resolves the touched keys not yet merged to study ids (a response touches its report's study, a branch
   its studies) against the complete landed tables;
3. recomputes the case detail rows of the touched studies that are in the cohort, over the whole logs;
4. publishes a new snapshot: the previous rows of untouched studies still in the cohort, plus the recomputed
   rows; a study that left the cohort (month change, branch rename) drops out;
5. records the merged batches. A crash before this step repeats the merge of the same keys next time, which
   gives the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.config import ReportConfig
from caseflow.operators.keys import materialize, partitions_for
from caseflow.plans.cohort import Cohort, cohort_studies, resolve_as_of
from caseflow.plans.reports import case_detail, report_order
from caseflow.sinks.snapshots import SnapshotStore
from caseflow.sources.schemas import SCHEMAS
from caseflow.sources.tables import Tables
from caseflow.streaming.extracts import read_or_empty
from caseflow.streaming.jobs import stream_table

# The key of each input that says which parent its new rows touch.
TOUCH_KEYS = {
    "studies": "id",
    "study_statuses": "study_fk",
    "tat_metrics": "study_id",
    "reports": "study_fk",
    "ai_model_responses": "report_fk",
    "branches": "id",
}
TOUCHED_SCHEMA = T.StructType(
    [T.StructField("stream", T.StringType()), T.StructField("batch_id", T.LongType()), T.StructField("key", T.LongType())]
)
MERGED_SCHEMA = T.StructType(TOUCHED_SCHEMA.fields[:2])
TARGET = "case_detail_incremental"


def _record_touched(spark: SparkSession, sources: dict, root: str, max_files: int | None) -> None:
    for name, key in TOUCH_KEYS.items():
        stream = stream_table(spark, sources[name], name, max_files).select(F.col(key).alias("key"))

        def on_batch(batch: DataFrame, batch_id: int, name=name) -> None:
            (
                batch.where(F.col("key").isNotNull()).distinct()
                .select(F.lit(name).alias("stream"), F.lit(int(batch_id)).cast("long").alias("batch_id"), "key")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("stream", "batch_id").parquet(f"{root}/touched")
            )

        q = (
            stream.writeStream.option("checkpointLocation", f"{root}/checkpoints/{name}")
            .foreachBatch(on_batch).trigger(availableNow=True).start()
        )
        q.awaitTermination()


def touched_studies(pending: DataFrame, tables: Tables) -> DataFrame:
    """Study ids behind the pending touched keys."""
    direct = pending.where(F.col("stream").isin("studies", "study_statuses", "tat_metrics", "reports")).select(
        F.col("key").alias("study_id")
    )
    rids = pending.where(F.col("stream") == "ai_model_responses").select(F.col("key").alias("_rid"))
    reports = tables["reports"]
    via_reports = reports.join(rids, reports["id"] == rids["_rid"], "left_semi").select(F.col("study_fk").alias("study_id"))
    bids = pending.where(F.col("stream") == "branches").select(F.col("key").alias("_bid"))
    studies = tables["studies"]
    via_branches = studies.join(bids, studies["client_fk"] == bids["_bid"], "left_semi").select(
        F.col("id").alias("study_id")
    )
    return reduce(DataFrame.unionByName, [direct, via_reports, via_branches]).distinct()


def refresh_case_detail(
    spark: SparkSession,
    sources: dict,
    cfg: ReportConfig,
    root: str,
    max_files: int | None = None,
) -> DataFrame:
    """One incremental run; returns the snapshot rows a reader now sees."""
    rows = max(spark.read.schema(SCHEMAS[n]).parquet(p).count() for n, p in sources.items())
    with partitions_for(spark, rows):
        _refresh(spark, sources, cfg, root.rstrip("/"), max_files)
    return report_order(SnapshotStore(spark, root.rstrip("/")).current(TARGET))


def _refresh(spark: SparkSession, sources: dict, cfg: ReportConfig, root: str, max_files: int | None) -> None:
    _record_touched(spark, sources, root, max_files)
    touched = read_or_empty(spark, f"{root}/touched", TOUCHED_SCHEMA)
    merged = read_or_empty(spark, f"{root}/merged", MERGED_SCHEMA)
    pending = touched.join(merged, ["stream", "batch_id"], "left_anti")

    frames = {n: spark.read.schema(SCHEMAS[n]).parquet(p) for n, p in sources.items()}
    for n in SCHEMAS:
        frames.setdefault(n, spark.createDataFrame([], SCHEMAS[n]))
    tables = Tables(spark, frames=frames)
    as_of = resolve_as_of(tables, cfg)
    month = cohort_studies(tables, cfg, as_of)
    store = SnapshotStore(spark, root)
    previous = store.current(TARGET)
    ids = touched_studies(pending, tables)
    if previous is not None:  # studies that arrived before their day, or whose branch or month came in since
        seen = previous.select(F.col("study_id").alias("_seen"))
        ids = ids.union(month.join(seen, month["id"] == seen["_seen"], "left_anti").select("id")).distinct()
    ids = materialize(ids)
    touched_cohort = month.join(ids, month["id"] == ids["study_id"], "left_semi")
    fresh = case_detail(Cohort.build(tables, cfg, as_of, studies=touched_cohort), ordered=False)

    if previous is None:
        result = fresh
    else:
        in_month = month.select(F.col("id").alias("_sid"))
        keep = previous.join(in_month, previous["study_id"] == in_month["_sid"], "left_semi")
        keep = keep.join(ids, keep["study_id"] == ids["study_id"], "left_anti")
        result = keep.unionByName(fresh)
    outcome = store.publish(result, TARGET, on_empty="replace")
    if outcome.status == "failed":
        raise RuntimeError(outcome.error)
    pending.select("stream", "batch_id").distinct().write.mode("append").parquet(f"{root}/merged")
