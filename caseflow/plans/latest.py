"""Latest value per key over whole histories: report versions, reporters, AI responses, skip reasons,
QC rejections. Each is one ``groupBy`` on the parent key; callers restrict the log to the keys they need
first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.functions import labels as L
from caseflow.operators.logs import latest_value


def latest_report_per_study(reports: DataFrame) -> DataFrame:
    """Latest version per study by (created_at, id); the latest known author may come from an older version."""
    ts, rid, rad = F.col("created_at"), F.col("id"), F.col("rad_fk")
    return reports.groupBy(F.col("study_fk").alias("study_id")).agg(
        latest_value(rid, [ts, rid]).alias("latest_report_id"),
        F.max(ts).alias("latest_report_time"),
        latest_value(rad, [ts, rid]).alias("latest_rad_fk"),
        F.count(F.lit(1)).alias("report_versions"),
    )


def latest_reporter_label(statuses: DataFrame, automation_ids: Iterable[int]) -> DataFrame:
    """User on the latest exactly-'REPORTED' event per study and whether it is an automation account."""
    user = F.col("by_user_fk")
    return (
        statuses.where((F.col("status") == F.lit(C.REPORTED)) & F.col("study_fk").isNotNull())
        .groupBy(F.col("study_fk").alias("study_id"))
        .agg(latest_value(user, [F.col("created_at"), user]).alias("latest_reporter_fk"))
        .withColumn("reported_as", L.automation_label(F.col("latest_reporter_fk"), automation_ids))
    )


def latest_ai_classification(responses: DataFrame) -> DataFrame:
    """Latest non-NULL findings per report (ties: greater text) and the classification they state."""
    findings = F.col("findings")
    return (
        responses.where(F.col("report_fk").isNotNull())
        .groupBy("report_fk")
        .agg(latest_value(findings, [F.col("created_at"), findings]).alias("latest_findings"))
        .withColumn("classification", L.classification(F.col("latest_findings")))
    )


def study_latest_classification(latest_reports: DataFrame, responses: DataFrame) -> DataFrame:
    """Classification of the latest response to each study's latest report; no fallback to older versions.

    ``latest_reports`` is ``latest_report_per_study`` output. The response log is reduced per report first and
    only then joined, so the join sees one row per report.
    """
    per_report = latest_ai_classification(responses).select(
        F.col("report_fk").alias("_rid"), F.col("classification").alias("_cls")
    )
    lr = latest_reports.select("study_id", "latest_report_id")
    return lr.join(per_report, lr["latest_report_id"] == per_report["_rid"], "left").select(
        "study_id", "latest_report_id", F.coalesce(F.col("_cls"), F.lit(C.NO_CLASSIFICATION)).alias("classification")
    )


def author_names(ancillaries: DataFrame) -> DataFrame:
    """Person id to 'first last' (NULL when either part is NULL)."""
    return ancillaries.select(
        F.col("id").alias("person_id"), L.full_name(F.col("first_name"), F.col("last_name")).alias("author_name")
    )


def latest_author_name(latest_reports: DataFrame, ancillaries: DataFrame) -> DataFrame:
    lr = latest_reports.select("study_id", "latest_rad_fk")
    people = author_names(ancillaries)
    return lr.join(people, lr["latest_rad_fk"] == people["person_id"], "left").select(
        "study_id", "latest_rad_fk", "author_name"
    )


def author_automation_label(studies: DataFrame, latest_reports: DataFrame, automation_ids: Iterable[int]) -> DataFrame:
    """Every study, with its latest known author and whether that author is an automation account."""
    lr = latest_reports.select(F.col("study_id").alias("_sid"), "latest_rad_fk")
    s = studies.select(F.col("id").alias("study_id"))
    return s.join(lr, s["study_id"] == lr["_sid"], "left").select(
        "study_id", "latest_rad_fk", L.automation_label(F.col("latest_rad_fk"), automation_ids).alias("out_report_type")
    )


def latest_reason_per_study(logs: DataFrame) -> DataFrame:
    """Id of the latest logged skip reason per study (ties: greater id)."""
    rf = F.col("reason_fk")
    return logs.groupBy(F.col("study_fk").alias("study_id")).agg(
        latest_value(rf, [F.col("created_at"), rf]).alias("latest_reason_fk")
    )


def latest_skip_reason(logs: DataFrame, reasons: DataFrame) -> DataFrame:
    """Latest logged skip reason per study and its lookup row; an unknown id loses both."""
    latest = latest_reason_per_study(logs)
    r = reasons.select(F.col("id").alias("reason_id"), "reason")
    return latest.join(r, latest["latest_reason_fk"] == r["reason_id"], "left").select(
        "study_id", "latest_reason_fk", "reason_id", "reason"
    )
