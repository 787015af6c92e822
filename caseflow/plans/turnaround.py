"""Turnaround-time (TAT) rows: SLA breach flags, validation and distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.functions import labels as L
from caseflow.functions.rules import with_rules_columns
from caseflow.operators.keys import materialize
from caseflow.operators.logs import status_milestones
from caseflow.operators.quantiles import exact_median
from caseflow.plans.latest import author_automation_label, latest_report_per_study
from caseflow.plans.status import minutes_between


def study_modality(studies: DataFrame, *more: str) -> DataFrame:
    """Each study's id as ``_sid``, its display modality, and ``more`` of its columns."""
    return with_rules_columns(studies.select("id", "modalities", "rules", *more)).select(
        F.col("id").alias("_sid"), "modality", *more
    )


def tat_sla_breach(metrics: DataFrame, studies: DataFrame, rules=C.SLA_RULES, mode: str = "lowest_match") -> DataFrame:
    """Every metrics row, repeats included, with its study's modality and breach flag."""
    m = study_modality(studies)
    return metrics.join(m, metrics["study_id"] == m["_sid"], "left").select(
        "study_id", "modality", F.col("tat_min").alias("tat_minutes"),
        L.sla_breach(F.col("modality"), F.col("tat_min"), rules, mode).alias("tat_breach"),
    )


def tat_metric_consistency(metrics: DataFrame, tolerance_minutes: float = 0.01) -> DataFrame:
    """Metrics rows that contradict their own timestamps, with the first issue that applies."""
    computed = minutes_between(F.col("created_datetime"), F.col("completed_datetime"))
    tat = F.col("tat_min")
    issue = (
        F.when(tat.isNull(), F.lit("missing_tat"))
        .when(F.col("completed_datetime").isNull(), F.lit("missing_completion"))
        .when(tat < 0, F.lit("negative"))
        .when(F.abs(tat - F.col("computed_minutes")) > F.lit(tolerance_minutes), F.lit("mismatch"))
    )
    return (
        metrics.withColumn("computed_minutes", computed)
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("study_id", "created_datetime", "completed_datetime", "tat_min", "computed_minutes", "issue")
    )


def tat_metric_duplicates(metrics: DataFrame) -> DataFrame:
    """Studies with two or more metrics rows. A single distinct aggregate is planned with one shuffle on the
    study id; the whole row is counted as a struct, so rows differing only in NULLs compare equal."""
    whole_row = F.struct("created_datetime", "completed_datetime", "tat_min")
    return (
        metrics.groupBy("study_id")
        .agg(
            F.count(F.lit(1)).alias("metrics_rows"),
            F.count_distinct(whole_row).alias("distinct_rows"),
            F.min("tat_min").alias("min_tat"),
            F.max("tat_min").alias("max_tat"),
        )
        .where(F.col("metrics_rows") >= 2)
        .select(
            "study_id", "metrics_rows", "distinct_rows",
            (F.col("metrics_rows") > F.col("distinct_rows")).alias("exact_repeat"), "min_tat", "max_tat",
        )
    )


def approx_tat_quantiles_by_modality(metrics: DataFrame, studies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of the turnaround per modality with ``percentile_approx``: a mergeable sketch per
    partition, so a hot modality never gathers its rows in one task. Rank error is at most rows / accuracy."""
    m = study_modality(studies)
    rows = metrics.where(F.col("tat_min").isNotNull())
    joined = rows.join(m, rows["study_id"] == m["_sid"], "left")
    q = F.percentile_approx("tat_min", [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("modality").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "modality", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def unmeasured_completions(studies: DataFrame, statuses: DataFrame, metrics: DataFrame, rules) -> DataFrame:
    """Completed studies without a turnaround value, with the minutes that the status log suggests.

    Reports count such studies as not breaching; ``likely_breach`` applies the limits to the minutes from first
    assignment to last completion instead.
    """
    log = status_milestones(statuses.where(F.col("status").isin(C.ASSIGNED, C.COMPLETED))).where("last_completed_at is not null")
    measured = metrics.groupBy(F.col("study_id").alias("_mid")).agg(F.count("tat_min").alias("_values"))
    s = study_modality(studies, "client_fk")
    found = log.join(measured, log["study_id"] == measured["_mid"], "left").where(F.coalesce("_values", F.lit(0)) == 0)
    df = found.join(s, found["study_id"] == s["_sid"])
    df = df.withColumn("log_minutes", minutes_between(F.col("first_assigned_at"), F.col("last_completed_at")))
    return df.select(
        "study_id", F.col("client_fk").alias("client_id"), "modality", F.col("_values").isNotNull().alias("has_metrics_row"), "first_assigned_at",
        "last_completed_at", "log_minutes", L.sla_breach(F.col("modality"), F.col("log_minutes"), rules).alias("likely_breach"),
    )


def automation_turnaround_comparison(studies: DataFrame, reports: DataFrame, metrics: DataFrame, qcs: DataFrame,
                                     automation_ids, rules=C.SLA_RULES) -> DataFrame:
    """Eligible studies with a known author, by modality and by whether automation wrote the latest report.

    A study's turnaround is its greatest one, so repeated metrics rows change nothing.
    """
    s = with_rules_columns(studies).where(L.loose_eligibility(F.col("study_name")) == C.ELIGIBLE).select("id", "modality")
    authors = author_automation_label(studies, latest_report_per_study(reports), automation_ids).where("latest_rad_fk is not null")
    rejected = (reports.select(F.col("id").alias("report_id"), "study_fk").join(
        qcs.where(F.col("status").isin(list(C.REJECTION_STATUSES))), F.col("report_id") == F.col("report_fk"), "left_semi")
        .select(F.col("study_fk").alias("rejected_study")).distinct())
    turnaround = metrics.groupBy(F.col("study_id").alias("timed_study")).agg(F.max("tat_min").alias("minutes"))
    known = (s.join(authors, F.col("id") == F.col("study_id")).join(turnaround, F.col("id") == F.col("timed_study"), "left")
             .join(rejected, F.col("id") == F.col("rejected_study"), "left")
             .select("modality", "out_report_type", "minutes", L.sla_breach(F.col("modality"), F.col("minutes"), rules).alias("breach"),
                     F.col("rejected_study").isNotNull().alias("rejected")))
    known = materialize(known)
    group = ["modality", "out_report_type"]
    medians = exact_median(known, group, "minutes").select(F.struct(*group).alias("of"), "median")
    sums = known.groupBy(*group).agg(
        F.count(F.lit(1)).alias("studies"), F.count("minutes").alias("timed_studies"), F.avg("minutes").alias("avg_tat_minutes"),
        F.sum("breach").alias("breached_studies"), F.count_if("rejected").alias("rejected_studies"))
    return sums.join(medians, F.struct(*group) == F.col("of"), "left").select(
        *group, "studies", "timed_studies", "avg_tat_minutes", F.col("median").alias("median_tat_minutes"), "breached_studies", "rejected_studies")
