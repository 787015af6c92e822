"""Quality-control rollups: QC reviews reach studies through report versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.functions import labels as L
from caseflow.operators.logs import latest_value


def qc_rows_with_authors(qcs: DataFrame, reports: DataFrame, ancillaries: DataFrame) -> DataFrame:
    """Each QC row joined to its report (rows matching no report drop out) and that report's author name."""
    r = reports.select(F.col("id").alias("_rid"), "study_fk", "rad_fk")
    people = ancillaries.select(
        F.col("id").alias("_pid"), L.full_name(F.col("first_name"), F.col("last_name")).alias("author_name")
    )
    joined = qcs.join(r, qcs["report_fk"] == r["_rid"], "inner")
    return joined.join(people, joined["rad_fk"] == people["_pid"], "left").select(
        "study_fk", "report_fk", "status", "name", "created_at", "author_name"
    )


def rejection_rollup(rows: DataFrame) -> DataFrame:
    """Per study: rejection rows, EQC rejections, latest rejection time and author, greatest reviewer name."""
    status, ts = F.col("status"), F.col("created_at")
    rejected = status.isin(list(C.REJECTION_STATUSES))
    eqc = status == F.lit(C.EQC_REJECTED)
    return (
        rows.groupBy(F.col("study_fk").alias("study_id"))
        .agg(
            F.count_if(rejected).alias("rejected_reports"),
            F.count_if(eqc).alias("eqc_rejected_times"),
            F.max(F.when(rejected, ts)).alias("rejection_time"),
            latest_value(F.col("author_name"), [ts, F.col("author_name")], where=rejected).alias("rejected_rad_name"),
            F.max("name").alias("qc_name"),
        )
        .withColumn("eqc_rejected", F.col("eqc_rejected_times") > 0)
        .select(
            "study_id", "rejected_reports", "eqc_rejected_times", "eqc_rejected", "rejection_time",
            "rejected_rad_name", "qc_name",
        )
    )


def qc_rejection_rollup(qcs: DataFrame, reports: DataFrame, ancillaries: DataFrame) -> DataFrame:
    return rejection_rollup(qc_rows_with_authors(qcs, reports, ancillaries))
