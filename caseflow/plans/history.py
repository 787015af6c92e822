"""Views over the whole history of studies: each study's events, the patient's earlier studies, and readers' workload."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions import labels as L
from caseflow.functions.rules import with_rules_columns
from caseflow.operators.keys import gathered_by, restrict
from caseflow.plans.cohort import tenant_studies
from caseflow.plans.latest import author_names, latest_report_per_study
from caseflow.plans.turnaround import study_modality
from caseflow.sources.tables import Tables


def study_timeline(tables: Tables) -> DataFrame:
    """Every event of every study, numbered in order of time, from six logs.

    Rows that agree in all columns are one event. Reviews and AI responses reach their study through their report; these
    logs grow with the history, so they are never sent whole to every executor.
    """
    reports = tables["reports"].select(F.col("id").alias("of_report"), F.col("study_fk").alias("of_study"))
    none = {"event": F.lit(None).cast("string"), "report_id": F.lit(None).cast("long"), "user_id": F.lit(None).cast("long"), "person": F.lit(None).cast("string")}

    def events(df: DataFrame, source: str, study: str, **known: Column) -> DataFrame:
        return df.select(F.col(study).alias("study_id"), F.col("created_at").alias("event_at"), F.lit(source).alias("source"),
                         *[known.get(c, empty).alias(c) for c, empty in none.items()])

    def of_report(name: str, *columns: str | Column) -> DataFrame:
        return tables[name].select("report_fk", "created_at", *columns).join(reports.hint("merge"), F.col("report_fk") == F.col("of_report"))

    reasons = tables["ai_skip_reasons"].select(F.col("id").alias("reason_id"), "reason")
    log = reduce(DataFrame.unionByName, [
        events(tables["studies"], "studies", "id"),
        events(tables["study_statuses"], "study_statuses", "study_fk", event=F.col("status"), user_id=F.col("by_user_fk")),
        events(tables["reports"], "reports", "study_fk", report_id=F.col("id"), user_id=F.col("rad_fk")),
        events(of_report("report_qcs", "status", "name"), "report_qcs", "of_study", event=F.col("status"), report_id=F.col("report_fk"), person=F.col("name")),
        events(of_report("ai_model_responses", L.classification(F.col("findings")).alias("class")), "ai_model_responses", "of_study", event=F.col("class"), report_id=F.col("report_fk")),
        events(tables["ai_study_logs"].join(reasons, F.col("reason_fk") == F.col("reason_id"), "left"), "ai_study_logs", "study_fk", event=F.col("reason")),
    ]).where("study_id is not null")
    rows = sum(tables[t].count() for t in ("studies", "study_statuses", "reports", "report_qcs", "ai_model_responses", "ai_study_logs"))
    people = author_names(tables["ancillaries"])
    columns = ("event_at", "source", "event", "report_id", "user_id", "person")
    log = (log.join(people, F.col("user_id") == F.col("person_id"), "left").withColumn("person", F.coalesce("person", "author_name"))
           .select("study_id", *columns))
    log = gathered_by(log, "study_id", rows).distinct()
    order = Window.partitionBy("study_id").orderBy(*[F.asc_nulls_last(c) for c in columns])
    return log.select("study_id", F.row_number().over(order).cast("long").alias("event_no"), *columns)


def patient_prior_studies(tables: Tables, tenant: str) -> DataFrame:
    """For every study of the tenant, how many earlier reported ones its patient has, and which one to compare it with.

    Patients are told apart by id without regard to letter case and outer spaces. Studies without one have no priors; each
    is a group of its own, so they never gather in one task.
    """
    studies = with_rules_columns(tenant_studies(tables, tenant)).select("id", "patient_id", "modality", "created_at")
    latest = latest_report_per_study(restrict(tables["reports"], "study_fk", studies, "id"))
    patient = F.lower(F.trim("patient_id"))
    known = (studies.join(latest, F.col("id") == F.col("study_id"), "left")
             .withColumn("patient", F.when(patient != "", patient).otherwise(F.concat(F.lit(" "), F.col("id").cast("string"))))
             .withColumn("prior", F.when(F.col("study_id").isNotNull(), F.struct("id", "latest_report_id", "created_at"))))

    def earlier(*group: str):
        return Window.partitionBy(*group).orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, -1)

    same = F.when(F.col("modality").isNotNull(), F.last("prior", ignorenulls=True).over(earlier("patient", "modality")))
    return known.select(
        "id", "patient_id", "modality", "created_at", F.count("prior").over(earlier("patient")).alias("priors"),
        F.last("prior", ignorenulls=True).over(earlier("patient")).alias("latest"), same.alias("same"),
    ).select(
        F.col("id").alias("study_id"), "patient_id", "modality", "priors", F.col("latest.id").alias("latest_prior_id"), F.col("same.id").alias("comparison_id"),
        F.col("same.latest_report_id").alias("comparison_report_id"), F.datediff("created_at", "same.created_at").alias("days_since_comparison"))


def reader_monthly_workload(reports: DataFrame, studies: DataFrame, ancillaries: DataFrame) -> DataFrame:
    """Report versions, studies and final reports of each reader, by month, modality and shift.

    A final report is its study's latest version, so each study is counted once. Reports without a known author or study
    are groups of their own.
    """
    latest = latest_report_per_study(reports).select(F.col("study_id").alias("of_study"), "latest_report_id")
    rows = (reports.where("created_at is not null").join(latest, F.col("study_fk") == F.col("of_study"), "left")
            .join(study_modality(studies), F.col("study_fk") == F.col("_sid"), "left"))
    counts = rows.groupBy(F.trunc("created_at", "month").alias("month"), "rad_fk", "modality", L.shift(F.hour("created_at")).alias("timeframe")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("study_fk").alias("studies"), F.count_if(F.col("id") == F.col("latest_report_id")).alias("final_reports"))
    return counts.join(author_names(ancillaries), F.col("rad_fk") == F.col("person_id"), "left").select(
        "month", "rad_fk", "modality", "timeframe", F.col("author_name").alias("reader_name"), "reports", "studies", "final_reports")
