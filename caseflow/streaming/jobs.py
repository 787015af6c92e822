"""Structured Streaming jobs that keep per-study tables current as log rows arrive.

Every job reads its inputs with ``readStream`` (file sources, any micro-batch split, late rows of any age),
keeps its aggregation state in Spark's state store under a checkpoint, and writes only changed keys. No
watermark is set: a row of any age must still count, so state is kept per key for the life of the table, the
same size as the table itself. A restart from the same checkpoint resumes without losing or double-counting
rows, because the state store and the source offsets commit together and each batch's output is replaced, not
appended, when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.functions import labels as L
from caseflow.functions.rules import with_rules_columns
from caseflow.operators.logs import status_milestones
from caseflow.plans.latest import latest_reason_per_study, latest_report_per_study
from caseflow.plans.qc import qc_rejection_rollup
from caseflow.sources.schemas import SCHEMAS
from caseflow.streaming.keyed_table import KeyedTable

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",  # a batch stores its changes, not new files of the state
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # counting costs another lookup for every changed key
}


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of table ``name`` from ``path``: a folder of Parquet files or a glob of them."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large per-key state off the JVM heap and its batches cheap, as far as the session has not chosen otherwise."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)
    for key, value in STATE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _run(query_df: DataFrame, checkpoint: str, on_batch, output_mode: str = "update", available_now: bool = True):
    _use_rocksdb(query_df.sparkSession)
    writer = query_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _upsert_into(table: KeyedTable):
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    return on_batch


# Per-study milestones ---------------------------------------------------------------------------------------

MILESTONE_COLUMNS = ("study_id", "first_event_at", "first_assigned_at", "last_completed_at", "events")


def run_status_milestones(spark, source: str, table_path: str, checkpoint: str, **kw) -> KeyedTable:
    table = KeyedTable(spark, table_path, ["study_id"], MILESTONE_COLUMNS)
    _run(status_milestones(stream_table(spark, source, "study_statuses", kw.get("max_files"))), checkpoint,
         _upsert_into(table), available_now=kw.get("available_now", True))
    return table


# Latest report per study -----------------------------------------------------------------------------------

LATEST_REPORT_COLUMNS = ("study_id", "latest_report_id", "latest_report_time", "latest_rad_fk", "report_versions")


def run_latest_report(spark, source: str, table_path: str, checkpoint: str, **kw) -> KeyedTable:
    table = KeyedTable(spark, table_path, ["study_id"], LATEST_REPORT_COLUMNS)
    _run(latest_report_per_study(stream_table(spark, source, "reports", kw.get("max_files"))), checkpoint,
         _upsert_into(table), available_now=kw.get("available_now", True))
    return table


# Skip reasons ------------------------------------------------------------------------------------------------

SKIP_REASON_COLUMNS = ("study_id", "latest_reason_fk", "reason_id", "reason")


def run_skip_reason_latest(spark, source: str, reasons: DataFrame, table_path: str, checkpoint: str, **kw) -> KeyedTable:
    """Latest skip reason per study; the reason text is looked up per changed study in each batch."""
    table = KeyedTable(spark, table_path, ["study_id"], SKIP_REASON_COLUMNS)
    logs = stream_table(spark, source, "ai_study_logs", kw.get("max_files"))
    r = reasons.select(F.col("id").alias("reason_id"), "reason")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        joined = batch.join(r, batch["latest_reason_fk"] == r["reason_id"], "left")
        table.upsert(joined, batch_id)

    _run(latest_reason_per_study(logs), checkpoint, on_batch, available_now=kw.get("available_now", True))
    return table


# QC rejection rollup -----------------------------------------------------------------------------------------

QC_ROLLUP_COLUMNS = (
    "study_id", "rejected_reports", "eqc_rejected_times", "eqc_rejected", "rejection_time", "rejected_rad_name",
    "qc_name",
)


def run_qc_rejection_rollup(
    spark, source: str, reports: DataFrame, ancillaries: DataFrame, table_path: str, checkpoint: str, **kw
) -> KeyedTable:
    """QC rows joined to the (complete) report and people tables as they stream in, rolled up per study."""
    table = KeyedTable(spark, table_path, ["study_id"], QC_ROLLUP_COLUMNS)
    qcs = stream_table(spark, source, "report_qcs", kw.get("max_files"))
    _run(qc_rejection_rollup(qcs, reports, ancillaries), checkpoint, _upsert_into(table), available_now=kw.get("available_now", True))
    return table


# Open studies ------------------------------------------------------------------------------------------------

OPEN_COLUMNS = ("study_id", "client_id", "created_at", "first_event_at")


def run_open_studies(spark, studies_source: str, statuses_source: str, table_path: str, checkpoint: str, **kw):
    """Open studies from two streams: a study row makes a study known, any terminal status row closes it
    for good. Both streams are projected to one shape and unioned before one stateful aggregation, so a
    status row may arrive before its study."""
    table = KeyedTable(spark, table_path, ["study_id"], OPEN_COLUMNS)
    studies = stream_table(spark, studies_source, "studies", kw.get("max_files")).select(
        F.col("id").alias("study_id"), F.lit(True).alias("known"), F.col("client_fk").alias("client_id"),
        F.col("created_at"), F.lit(None).cast("timestamp_ntz").alias("event_at"), F.lit(False).alias("terminal"),
    )
    statuses = stream_table(spark, statuses_source, "study_statuses", kw.get("max_files"))
    events = statuses.where(F.col("study_fk").isNotNull()).select(
        F.col("study_fk").alias("study_id"), F.lit(False).alias("known"), F.lit(None).cast("long").alias("client_id"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"), F.col("created_at").alias("event_at"),
        F.col("status").isin(list(C.TERMINAL_STATUSES)).alias("terminal"),
    )
    state = studies.unionByName(events).groupBy("study_id").agg(
        F.max("known").alias("known"),
        F.max("client_id").alias("client_id"),
        F.max("created_at").alias("created_at"),
        F.min("event_at").alias("first_event_at"),
        F.max("terminal").alias("terminal"),
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        open_now = batch.where(F.col("known") & ~F.col("terminal"))
        closed = batch.where(F.col("terminal"))
        table.upsert(open_now, batch_id, deleted=closed)

    _run(state, checkpoint, on_batch, available_now=kw.get("available_now", True))
    return table


# Hourly assignments --------------------------------------------------------------------------------------------

HOURLY_COLUMNS = ("hour_start", "study_fk", "assignments")


def run_hourly_assignments(spark, source: str, table_path: str, checkpoint: str, **kw) -> KeyedTable:
    """Assignment rows counted per (clock hour, study) in state; the hourly view sums them on read, so a
    distinct study count needs no distinct aggregate in the stream."""
    table = KeyedTable(spark, table_path, ["hour_start", "study_fk"], HOURLY_COLUMNS)
    statuses = stream_table(spark, source, "study_statuses", kw.get("max_files"))
    per_hour_study = (
        statuses.where(F.col("status") == F.lit(C.ASSIGNED))
        .groupBy(hour_start(F.col("created_at")).alias("hour_start"), "study_fk")
        .agg(F.count(F.lit(1)).alias("assignments"))
    )
    _run(per_hour_study, checkpoint, _upsert_into(table), available_now=kw.get("available_now", True))
    return table


def hour_start(ts):
    """The clock hour of a wall-clock timestamp, kept as ``TIMESTAMP_NTZ`` (``date_trunc`` would return a
    session-time-zone timestamp)."""
    return F.to_timestamp_ntz(F.date_format(ts, "yyyy-MM-dd HH:00:00"))


def hourly_assignments_view(table: KeyedTable) -> DataFrame:
    return (
        table.read()
        .groupBy("hour_start")
        .agg(F.sum("assignments").cast("long").alias("assignments"), F.count("study_fk").alias("studies"))
    )


# Turnaround breach alerts ----------------------------------------------------------------------------------------

ALERT_SCHEMA = "study_id long, modality string, tat_minutes double, tat_breach int"


def run_tat_breach_alerts(spark, source: str, studies: DataFrame, alerts_path: str, checkpoint: str, **kw):
    """Append one alert per arriving breaching metrics row to a Parquet alert table. The file sink commits
    each batch exactly once through its metadata log, so a restart neither loses nor repeats alerts."""
    metrics = stream_table(spark, source, "tat_metrics", kw.get("max_files"))
    known = studies.select(F.col("id").alias("_sid"), "modalities", "rules")
    # Rules are read after the join, so each batch parses those of its own studies only.
    of_batch = with_rules_columns(metrics.join(known, metrics["study_id"] == known["_sid"], "left"))
    alerts = (
        of_batch.select(
            "study_id", "modality", F.col("tat_min").alias("tat_minutes"),
            L.sla_breach(F.col("modality"), F.col("tat_min")).alias("tat_breach"),
        )
        .where(F.col("tat_breach") == 1)
    )
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    q = writer.trigger(availableNow=True).start(alerts_path) if kw.get("available_now", True) else writer.start(alerts_path)
    if kw.get("available_now", True):
        q.awaitTermination()
    return alerts_path
