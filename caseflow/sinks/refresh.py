"""The hourly refresh: one ``as_of``, the four reports over one shared cohort, a safe publish of each, a
refresh log and freshness stamps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.config import ReportConfig
from caseflow.plans.cohort import Cohort, resolve_as_of
from caseflow.plans.reports import UNORDERED_REPORTS, report_order
from caseflow.sinks.snapshots import FAILED, PublishOutcome, SnapshotStore, new_run_id
from caseflow.sources.tables import Tables

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("refreshed_at", T.TimestampNTZType()),
    ]
)
STAMP_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("stamped_at", T.TimestampNTZType()),
    ]
)
# Targets whose freshness label the summary views show.
STAMPED_TARGETS = ("case_detail", "qc_rejections")


def freshness_label(ts: dt.datetime) -> str:
    return "Last Updated: " + ts.strftime("%Y-%m-%d %H:%M:%S")


def refresh_reports(
    spark: SparkSession,
    tables: Tables,
    cfg: ReportConfig,
    store: SnapshotStore,
    now: dt.datetime | None = None,
    reports: dict | None = None,
) -> DataFrame:
    """Build and publish the four reports in order; a failing report is logged and the rest still run.

    Returns one row per report: (report, status, row_count, refreshed_at). Rerunning with the same inputs and
    ``as_of`` publishes the same rows.
    """
    refreshed_at = (now or cfg.local_time()).replace(microsecond=0)
    run_id = new_run_id(refreshed_at)
    reports = reports or UNORDERED_REPORTS
    outcomes: list[PublishOutcome] = []
    cohort = None
    try:
        as_of = resolve_as_of(tables, cfg, refreshed_at)
        cohort = Cohort.build(tables, cfg, as_of)
    except Exception as exc:  # no cohort: every report fails, the stamp is still written
        cohort_error = str(exc)
    for name, build in reports.items():
        if cohort is None:
            outcomes.append(PublishOutcome(name, run_id, FAILED, None, refreshed_at, None, cohort_error))
            store.try_record(outcomes[-1])
            continue
        try:
            df = build(cohort)
        except Exception as exc:
            outcomes.append(PublishOutcome(name, run_id, FAILED, None, refreshed_at, None, str(exc)))
            store.try_record(outcomes[-1])
            continue
        outcomes.append(store.publish(df, name, on_empty=cfg.on_empty, run_id=run_id, refreshed_at=refreshed_at))
    stamps = [(t, freshness_label(refreshed_at), refreshed_at) for t in STAMPED_TARGETS]
    spark.createDataFrame(stamps, STAMP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store.root}/freshness")
    rows = [(o.target, o.status, o.row_count, o.refreshed_at) for o in outcomes]
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)


def read_report(store: SnapshotStore, report: str) -> DataFrame | None:
    """The current snapshot of a report, in report order."""
    df = store.current(report)
    return report_order(df) if df is not None else None


def latest_freshness(spark: SparkSession, root: str) -> DataFrame:
    """The newest freshness label per stamped target."""
    stamps = spark.read.schema(STAMP_SCHEMA).parquet(f"{root.rstrip('/')}/freshness")
    return stamps.groupBy("target").agg(F.max("stamped_at").alias("stamped_at")).withColumn(
        "label", F.concat(F.lit("Last Updated: "), F.date_format("stamped_at", "yyyy-MM-dd HH:mm:ss"))
    )
