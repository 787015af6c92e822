"""Rollups for the reading desk and the quality team, built on the reports and on whole histories.

Every rollup is a ``groupBy`` with map-side partial aggregation, so a hot branch, modality or reviewer is
pre-combined on each executor. Distinct study counts use Spark's distinct-aggregate planning, which
first groups by (group, study) and so splits a hot group across tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.config import ReportConfig
from caseflow.functions import labels as L
from caseflow.operators.keys import restrict
from caseflow.operators.logs import open_parents
from caseflow.plans.cohort import tenant_studies
from caseflow.plans.latest import author_names, latest_report_per_study, latest_reporter_label
from caseflow.plans.studies import with_study_attributes
from caseflow.sources.tables import Tables

# From the case detail report ------------------------------------------------------------------------------


def daily_volume_tat_summary(case_detail: DataFrame) -> DataFrame:
    return case_detail.groupBy("study_date", "client_id", "modality").agg(
        F.max("client_name").alias("client_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("study_id").alias("studies"),
        F.count("tat_minutes").alias("with_tat"),
        F.sum("tat_breach").cast("long").alias("breaches"),
        F.avg("tat_minutes").alias("avg_tat_minutes"),
        F.count_distinct(F.when(F.col("reported_as") == F.lit(C.ELIGIBLE), F.col("study_id"))).alias(
            "automated_reported"
        ),
    )


def hourly_activation_volume(case_detail: DataFrame) -> DataFrame:
    return (
        case_detail.where(F.col("date_hour").isNotNull())
        .groupBy("date_hour")
        .agg(
            F.max("timeframe").alias("timeframe"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("study_id").alias("studies"),
            F.sum("tat_breach").cast("long").alias("breaches"),
        )
        .select("date_hour", "timeframe", "rows", "studies", "breaches")
    )


def breach_rate_by_modality_shift(case_detail: DataFrame) -> DataFrame:
    return (
        case_detail.where(F.col("tat_minutes").isNotNull())
        .groupBy("modality", "timeframe")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("tat_breach").cast("long").alias("breaches"))
        .withColumn("breach_rate", F.col("breaches") / F.col("rows"))
    )


# From the automation report -------------------------------------------------------------------------------


def automation_coverage_by_organ(inout: DataFrame) -> DataFrame:
    return (
        inout.groupBy("organ")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("study_id").alias("studies"),
            F.count_distinct(F.when(F.col("inout_check") == F.lit("True"), F.col("study_id"))).alias(
                "automated_studies"
            ),
        )
        .withColumn("automated_share", F.col("automated_studies") / F.col("studies"))
    )


def automation_skip_reason_counts(inout: DataFrame) -> DataFrame:
    return (
        inout.where(F.col("inout_check") == F.lit("False"))
        .groupBy("reason_id", "reason")
        .agg(F.count_distinct("study_id").alias("studies"))
    )


# From the pending report ------------------------------------------------------------------------------------


def pending_backlog_by_client(pending: DataFrame) -> DataFrame:
    return pending.groupBy("client_id", "client_name").agg(
        F.count(F.lit(1)).alias("open_studies"),
        F.count_if(F.col("activated_at").isNull()).alias("never_active"),
        F.min("activated_at").alias("oldest_activated_at"),
        F.max("study_date").alias("latest_study_date"),
    )


# Cohort views -----------------------------------------------------------------------------------------------


def study_classification_and_qc(cohort_ids: DataFrame, classification: DataFrame, rollup: DataFrame) -> DataFrame:
    """One row per cohort study with its classification and QC rollup columns (NULL when never reviewed)."""
    c = classification.select(F.col("study_id").alias("_c"), F.col("classification").alias("_cls"))
    r = rollup.select(
        F.col("study_id").alias("_r"), F.lit(True).alias("_reviewed"), "rejected_reports", "eqc_rejected"
    )
    df = cohort_ids.join(c, cohort_ids["study_id"] == c["_c"], "left")
    df = df.join(r, df["study_id"] == r["_r"], "left")
    return df.select(
        "study_id", "modality",
        F.coalesce(F.col("_cls"), F.lit(C.NO_CLASSIFICATION)).alias("classification"),
        F.coalesce(F.col("_reviewed"), F.lit(False)).alias("reviewed"),
        "rejected_reports", "eqc_rejected",
    )


def ai_classification_distribution(per_study: DataFrame) -> DataFrame:
    return per_study.groupBy("modality", "classification").agg(F.count(F.lit(1)).alias("studies"))


def ai_classification_vs_rejection(per_study: DataFrame) -> DataFrame:
    return (
        per_study.groupBy("classification")
        .agg(
            F.count(F.lit(1)).alias("studies"),
            F.count_if(F.col("reviewed")).alias("reviewed_studies"),
            F.count_if(F.col("rejected_reports") > 0).alias("rejected_studies"),
            F.count_if(F.col("eqc_rejected")).alias("eqc_studies"),
        )
        .withColumn("rejected_share", F.col("rejected_studies") / F.col("studies"))
    )


def reported_vs_authored_mismatch(cohort: DataFrame, statuses: DataFrame, reports: DataFrame, automation_ids) -> DataFrame:
    """Cohort studies whose status-log reporter label and report-table author label disagree."""
    rep = latest_reporter_label(statuses, automation_ids).select(F.col("study_id").alias("_a"), "latest_reporter_fk")
    lr = latest_report_per_study(reports).select(F.col("study_id").alias("_b"), "latest_rad_fk")
    df = cohort.select("study_id", "client_name")
    df = df.join(rep, df["study_id"] == rep["_a"], "left")
    df = df.join(lr, df["study_id"] == lr["_b"], "left")
    df = df.withColumns(
        {
            "reported_as": L.automation_label(F.col("latest_reporter_fk"), automation_ids),
            "out_report_type": L.automation_label(F.col("latest_rad_fk"), automation_ids),
        }
    )
    return df.where(F.col("reported_as") != F.col("out_report_type")).select(
        "study_id", "client_name", "latest_reporter_fk", "latest_rad_fk", "reported_as", "out_report_type"
    )


# Tenant history ---------------------------------------------------------------------------------------------


def tenant_open_backlog(tables: Tables, cfg: ReportConfig) -> DataFrame:
    studies = tenant_studies(tables, cfg.tenant)
    s = studies.select(F.col("id").alias("study_id"), F.col("client_fk").alias("client_id"), "client_name", "created_at")
    statuses = restrict(tables["study_statuses"], "study_fk", s, "study_id")
    return open_parents(s, "study_id", statuses, "study_fk", cfg.terminal_statuses).select(
        "study_id", "client_id", "client_name", "created_at", "first_event_at",
        F.trunc(F.to_date("created_at"), "month").alias("study_month"),
    )


def month_over_month_volume(tables: Tables, cfg: ReportConfig) -> DataFrame:
    """Monthly studies per tenant branch with completed, open and deleted-or-merged counts.

    The status log of the tenant's studies is reduced to three flags per study in one aggregation, then joined once."""
    s = tenant_studies(tables, cfg.tenant).select(
        F.col("id").alias("study_id"), F.col("client_fk").alias("client_id"), "client_name", "created_at"
    )
    status = F.col("status")
    flags = (
        restrict(tables["study_statuses"], "study_fk", s, "study_id")
        .groupBy(F.col("study_fk").alias("_sid"))
        .agg(
            F.max(status == F.lit(C.COMPLETED)).alias("_completed"),
            F.max(status.isin(list(cfg.terminal_statuses))).alias("_terminal"),
            F.max(status.isin("DELETED", "MERGED")).alias("_deleted_or_merged"),
        )
    )
    df = s.join(flags, s["study_id"] == flags["_sid"], "left")
    return df.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"), "client_id").agg(
        F.max("client_name").alias("client_name"),
        F.count(F.lit(1)).alias("studies"),
        F.count_if(F.coalesce(F.col("_completed"), F.lit(False))).alias("completed_studies"),
        F.count_if(~F.coalesce(F.col("_terminal"), F.lit(False))).alias("open_studies"),
        F.count_if(F.coalesce(F.col("_deleted_or_merged"), F.lit(False))).alias("deleted_or_merged"),
    )


# Whole-history audits ---------------------------------------------------------------------------------------


def _studies_with_author_label(studies: DataFrame, reports: DataFrame, cfg: ReportConfig) -> DataFrame:
    attrs = with_study_attributes(studies, cfg.procedures)
    lr = latest_report_per_study(reports).select(F.col("study_id").alias("_sid"), "latest_rad_fk")
    return attrs.join(lr, attrs["id"] == lr["_sid"], "left").withColumn(
        "out_report_type", L.automation_label(F.col("latest_rad_fk"), cfg.automation_ids)
    )


def eligibility_rule_audit(studies: DataFrame, reports: DataFrame, cfg: ReportConfig) -> DataFrame:
    df = _studies_with_author_label(studies, reports, cfg)
    return df.groupBy("study_name").agg(
        F.count(F.lit(1)).alias("studies"),
        F.count_if(F.col("study_count") >= 2).alias("multi_procedure"),
        F.count_if(F.col("report_type") == F.lit(C.ELIGIBLE)).alias("strict_eligible"),
        F.count_if(F.col("in_report_type") == F.lit(C.ELIGIBLE)).alias("loose_eligible"),
        F.count_if(F.col("out_report_type") == F.lit(C.ELIGIBLE)).alias("automated"),
    )


def automation_monthly_trend(studies: DataFrame, reports: DataFrame, cfg: ReportConfig) -> DataFrame:
    df = _studies_with_author_label(studies, reports, cfg)
    loose = F.col("in_report_type") == F.lit(C.ELIGIBLE)
    auto = F.col("out_report_type") == F.lit(C.ELIGIBLE)
    return (
        df.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("studies"),
            F.count_if(loose).alias("loose_eligible"),
            F.count_if(auto).alias("automated"),
            F.count_if(loose & auto).alias("automated_eligible"),
        )
        .withColumn(
            "automated_share",
            F.when(F.col("loose_eligible") > 0, F.col("automated_eligible") / F.col("loose_eligible")),
        )
    )


def radiologist_rejection_rates(reports: DataFrame, qcs: DataFrame, ancillaries: DataFrame) -> DataFrame:
    """Per author: reports, reviewed reports, QC rows, rejections. QC rows are reduced per report before they
    meet the reports, so the join is one-to-one on the report id."""
    status = F.col("status")
    per_report = qcs.groupBy(F.col("report_fk").alias("_rid")).agg(
        F.count(F.lit(1)).alias("_qc"),
        F.count_if(status.isin(list(C.REJECTION_STATUSES))).alias("_rej"),
        F.count_if(status == F.lit(C.EQC_REJECTED)).alias("_eqc"),
    )
    r = reports.where(F.col("rad_fk").isNotNull()).select("id", "rad_fk")
    df = r.join(per_report, r["id"] == per_report["_rid"], "left")
    out = df.groupBy("rad_fk").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count("_rid").alias("reviewed_reports"),
        F.coalesce(F.sum("_qc"), F.lit(0)).cast("long").alias("qc_rows"),
        F.coalesce(F.sum("_rej"), F.lit(0)).cast("long").alias("rejections"),
        F.coalesce(F.sum("_eqc"), F.lit(0)).cast("long").alias("eqc_rejections"),
    )
    people = author_names(ancillaries)
    return (
        out.join(people, out["rad_fk"] == people["person_id"], "left")
        .withColumn("rejection_rate", F.when(F.col("qc_rows") > 0, F.col("rejections") / F.col("qc_rows")))
        .select(
            "rad_fk", "author_name", "reports", "reviewed_reports", "qc_rows", "rejections", "eqc_rejections",
            "rejection_rate",
        )
    )


def qc_reviewer_activity(qcs: DataFrame) -> DataFrame:
    status = F.col("status")
    return (
        qcs.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("report_fk").alias("reports_reviewed"),
            F.count_if(status.isin(list(C.REJECTION_STATUSES))).alias("rejections"),
            F.count_if(status == F.lit(C.EQC_REJECTED)).alias("eqc_rejections"),
            F.min("created_at").alias("first_review_at"),
            F.max("created_at").alias("last_review_at"),
        )
    )


def approx_distinct_patients_by_branch(studies: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Distinct patients per branch from one HyperLogLog sketch each, which is merged map-side and near exact for
    small branches."""
    return studies.groupBy("client_fk").agg(
        F.count(F.lit(1)).alias("studies"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", F.lit(sketch_bits))), F.lit(0)).alias("patients_estimate"),
    )


# Escalation and quality follow-up ---------------------------------------------------------------------------


def pending_age_buckets(pending: DataFrame, measured_at: dt.datetime) -> DataFrame:
    """Open studies of the pending report by branch and time since activation; the bounds are the turnaround limits,
    which only a greater age exceeds."""
    at = L.ntz_literal(measured_at)
    age = F.timestamp_diff("MICROSECOND", F.col("activated_at"), at) / F.lit(3_600_000_000.0)
    bucket = F.when(F.col("activated_at").isNull() | (age < 0), "not activated")
    for hours, label in ((1, "0-1h"), (3, "1-3h"), (4, "3-4h"), (24, "4-24h")):
        bucket = bucket.when(age <= hours, label)
    return pending.groupBy("client_id", bucket.otherwise("over 24h").alias("age_bucket")).agg(
        F.max("client_name").alias("client_name"),
        F.count(F.lit(1)).alias("open_studies"),
        F.min("activated_at").alias("oldest_activated_at"),
    ).select("client_id", "client_name", "age_bucket", "open_studies", "oldest_activated_at", at.alias("measured_at"))


def qc_rejection_daily_summary(studies: DataFrame, rejections: DataFrame) -> DataFrame:
    """Rejections per branch and day of study creation; ``rejections`` has one row per reviewed study."""
    r = rejections.withColumnRenamed("study_id", "_sid")
    rejected, eqc = F.coalesce("rejected_reports", F.lit(0)), F.coalesce("eqc_rejected_times", F.lit(0))
    return studies.join(r, studies["id"] == r["_sid"], "left").groupBy("study_date", F.col("client_fk").alias("client_id")).agg(
        F.max("client_name").alias("client_name"),
        F.count(F.lit(1)).alias("studies"),
        F.count_if(rejected > 0).alias("rejected_studies"),
        F.sum(rejected).alias("rejections"),
        F.count_if(eqc > 0).alias("eqc_rejected_studies"),
        F.sum(eqc).alias("eqc_rejections"),
        (F.count_if(rejected > 0) / F.count(F.lit(1))).alias("rejected_share"),
        F.max("rejection_time").alias("latest_rejection_at"),
    )
