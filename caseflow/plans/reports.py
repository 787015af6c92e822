"""The four month-to-date reports.

Each starts from the materialized ``Cohort`` and left-joins logs that were restricted to the cohort and
reduced to one row per study; every such join is keyed on the study id, so Spark reuses one hash
partitioning across them. Only the turnaround table and ``mod_studies`` are joined unreduced, because a
repeated row there is meant to repeat the study. The final sort is a range-partitioned total order on
(client_name, study_id).
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow import config as C
from caseflow.functions import labels as L
from caseflow.plans.cohort import Cohort
from caseflow.plans.latest import author_names, latest_skip_reason
from caseflow.plans.qc import qc_rows_with_authors, rejection_rollup

CASE_DETAIL_COLUMNS = (
    "study_date", "order_id", "patient_id", "study_id", "client_id", "client_name", "patient_age", "study_name",
    "modality", "report_type", "reported_as", "activated_hour", "activated_at", "completed_at", "tat_minutes",
    "classification", "tat_applicable", "date_hour", "tat_breach", "timeframe", "study_link", "patient_type",
)
QC_REJECTION_COLUMNS = (
    "study_date", "order_id", "study_id", "patient_id", "client_id", "client_name", "study_name", "patient_age",
    "modality", "report_type", "activated_hour", "timeframe", "activated_at", "completed_at", "tat_minutes",
    "classification", "rejected_rad_name", "rejected_reports", "rejection_time", "qc_name", "eqc_rejected",
    "last_completed_rad", "eqc_rejected_times", "study_link", "reject_count", "rejection_frequency",
    "last_reported_at", "date_hour",
)
PENDING_COLUMNS = (
    "study_date", "study_id", "client_id", "client_name", "order_id", "patient_id", "patient_age", "study_name",
    "modality", "report_type", "activated_at", "status", "timeframe", "activated_hour", "study_link", "date_hour",
)
AUTOMATION_INOUT_COLUMNS = (
    "study_date", "activated_hour", "order_id", "patient_id", "study_id", "client_id", "client_name", "patient_age",
    "study_name", "modality", "organ", "in_report_type", "out_report_type", "inout_check", "activated_at",
    "completed_at", "tat_minutes", "study_id_copy", "reason_id", "study_link", "reason", "date_hour",
)

EPOCH = dt.datetime(1970, 1, 1)


def report_order(df: DataFrame) -> DataFrame:
    """Ascending client name (byte order), then study id."""
    return df.orderBy(F.asc_nulls_last("client_name"), F.asc_nulls_last("study_id"))


def _base(cohort: Cohort) -> DataFrame:
    return cohort.studies.select(
        *cohort.tags,
        "study_date", F.col("id").alias("study_id"), "order_id", "patient_id", F.col("client_fk").alias("client_id"),
        "client_name", "patient_age", "study_name", "study_count", "modality", "report_type", "in_report_type",
        "patient_type", "organ",
    )


def _left(df: DataFrame, other: DataFrame, fill: str = "null") -> DataFrame:
    """Joins ``other`` by study. Where a study has no row there, its columns are NULL, or under ``type_defaults`` the
    zero value of their type; NULLs of rows that do match stay."""
    other = other.withColumnRenamed("study_id", "_j")
    joined = df.join(other, df["study_id"] == other["_j"], "left")
    if fill == "type_defaults":
        unmatched = F.col("_j").isNull()
        joined = joined.withColumns(
            {f.name: F.when(unmatched, _type_default(f.dataType)).otherwise(F.col(f.name)) for f in other.schema if f.name != "_j"}
        )
    return joined.drop("_j")


def _tat_rows(cohort: Cohort) -> DataFrame:
    return cohort.tat_rows().select(
        "study_id", F.col("created_datetime").alias("m_activated_at"), F.col("completed_datetime").alias("m_completed_at"),
        F.col("tat_min").alias("tat_minutes"),
    )


def _milestones(cohort: Cohort) -> DataFrame:
    return cohort.status_summary()


def _activation_columns(activated: Column) -> dict[str, Column]:
    hour = F.hour(activated)
    return {"activated_hour": hour, "date_hour": L.hour_bucket(activated), "timeframe": L.shift(hour)}


def _type_default(dtype: T.DataType) -> Column:
    """Empty text, the epoch, or zero."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    return L.ntz_literal(EPOCH) if isinstance(dtype, T.TimestampNTZType) else F.lit(0).cast(dtype)


def case_detail(cohort: Cohort, ordered: bool = True) -> DataFrame:
    """Every cohort study, once per turnaround row, with eligibility, reporter, TAT, breach and classification."""
    cfg = cohort.cfg
    reporter = _milestones(cohort).select("study_id", "latest_reporter_fk")
    classification = cohort.classification().select("study_id", F.col("classification").alias("_classification"))
    df = _left(_left(_left(_base(cohort), _tat_rows(cohort)), reporter), classification)
    df = df.withColumns(
        {
            "reported_as": L.automation_label(F.col("latest_reporter_fk"), cfg.automation_ids),
            "classification": F.coalesce(F.col("_classification"), F.lit(C.NO_CLASSIFICATION)),
            "activated_at": F.col("m_activated_at"),
            "completed_at": F.col("m_completed_at"),
            "tat_applicable": F.lit(True),
            "tat_breach": L.sla_breach(F.col("modality"), F.col("tat_minutes"), cfg.sla_rules, cfg.sla_mode),
            "study_link": L.study_link(F.col("study_id"), cfg.link_prefix),
        }
    ).withColumns(_activation_columns(F.col("activated_at")))
    df = df.select(*cohort.tags, *CASE_DETAIL_COLUMNS)
    return report_order(df) if ordered else df


def qc_rejections(cohort: Cohort, ordered: bool = True) -> DataFrame:
    """Every cohort study, rejected or not, with milestones, rejection history and the latest report's author."""
    cfg = cohort.cfg
    fill = cfg.fill
    milestones = _milestones(cohort).select(
        "study_id", F.col("first_assigned_at").alias("activated_at"), F.col("last_completed_at").alias("completed_at")
    )
    latest = cohort.latest_reports()
    classification = cohort.classification().select("study_id", F.col("classification").alias("_classification"))
    rollup = rejection_rollup(
        qc_rows_with_authors(cohort.report_log("report_qcs"), cohort.reports(), cohort.tables["ancillaries"])
    )
    people = author_names(cohort.tables["ancillaries"])
    lr = latest.select("study_id", "latest_rad_fk")
    authors = lr.join(people, lr["latest_rad_fk"] == people["person_id"], "inner").select(
        "study_id", F.col("author_name").alias("last_completed_rad")
    )
    tat = _tat_rows(cohort).select("study_id", "tat_minutes")
    df = _left(_left(_left(_base(cohort), milestones, fill), tat, fill), classification)
    df = _left(_left(df, rollup, fill), authors, fill)
    df = df.withColumns(
        {
            "classification": F.coalesce(F.col("_classification"), F.lit(C.NO_CLASSIFICATION)),
            "rejected_reports": F.coalesce(F.col("rejected_reports"), F.lit(0).cast("long")),
            "eqc_rejected_times": F.coalesce(F.col("eqc_rejected_times"), F.lit(0).cast("long")),
            "eqc_rejected": F.coalesce(F.col("eqc_rejected"), F.lit(False)),
            "study_link": L.study_link(F.col("study_id"), cfg.link_prefix),
        }
    ).withColumns(_activation_columns(F.col("activated_at")))
    df = df.withColumns(
        {
            "reject_count": F.col("rejected_reports"),
            "rejection_frequency": F.col("rejected_reports"),
            "last_reported_at": F.col("completed_at"),
        }
    )
    df = df.select(*cohort.tags, *QC_REJECTION_COLUMNS)
    return report_order(df) if ordered else df


def pending_cases(cohort: Cohort, ordered: bool = True) -> DataFrame:
    """Cohort studies with no merged, deleted or completed status, ever."""
    cfg = cohort.cfg
    summary = _milestones(cohort).select(
        "study_id", F.col("first_event_at").alias("activated_at"), "terminal_rows"
    )
    open_ = _left(_base(cohort), summary).where(F.coalesce(F.col("terminal_rows"), F.lit(0)) == 0)
    df = open_.withColumns(
        {"status": F.lit("PENDING"), "study_link": L.study_link(F.col("study_id"), cfg.link_prefix)}
    ).withColumns(_activation_columns(F.col("activated_at")))
    df = df.select(*cohort.tags, *PENDING_COLUMNS)
    return report_order(df) if ordered else df


def automation_inout(cohort: Cohort, ordered: bool = True) -> DataFrame:
    """Loosely eligible cohort studies: did an automation account write the latest report, and the latest skip
    reason. Eligibility is a per-study label, so it filters the cohort before any log is joined."""
    cfg = cohort.cfg
    base = _base(cohort).where(F.col("in_report_type") == F.lit(C.ELIGIBLE))
    milestones = _milestones(cohort).select(
        "study_id", F.col("first_assigned_at").alias("activated_at"), F.col("last_completed_at").alias("completed_at")
    )
    tat = _tat_rows(cohort).select("study_id", "tat_minutes")
    authors = cohort.latest_reports().select("study_id", "latest_rad_fk")
    mod = cohort.log("mod_studies", "id").select(F.col("id").alias("study_id"), F.lit(1).alias("_mod"))
    skip = latest_skip_reason(cohort.log("ai_study_logs", "study_fk"), cohort.tables["ai_skip_reasons"]).select(
        "study_id", "reason_id", "reason"
    )
    df = _left(_left(_left(_left(_left(base, milestones), tat), authors), mod), skip)
    df = df.withColumns(
        {
            "out_report_type": L.automation_label(F.col("latest_rad_fk"), cfg.automation_ids),
            "study_id_copy": F.col("study_id"),
            "study_link": L.study_link(F.col("study_id"), cfg.link_prefix),
        }
    ).withColumns(_activation_columns(F.col("activated_at")))
    df = df.withColumn(
        "inout_check",
        F.when(
            (F.col("in_report_type") == F.lit(C.ELIGIBLE)) & (F.col("out_report_type") == F.lit(C.ELIGIBLE)),
            F.lit("True"),
        ).otherwise(F.lit("False")),
    )
    df = df.select(*cohort.tags, *AUTOMATION_INOUT_COLUMNS)
    return report_order(df) if ordered else df


REPORTS = {
    "case_detail": case_detail,
    "qc_rejections": qc_rejections,
    "pending_cases": pending_cases,
    "automation_inout": automation_inout,
}

# For tables, which have no row order: a sort would run the joins below it once more to find its ranges.
UNORDERED_REPORTS = {name: partial(build, ordered=False) for name, build in REPORTS.items()}
