"""Consistency laws between the four reports of one refresh, as violation counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.plans.cohort import Cohort
from caseflow.plans.reports import automation_inout, case_detail, pending_cases, qc_rejections


def _check(name: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def _ids(df: DataFrame, alias: str) -> DataFrame:
    return df.select(F.col("study_id").alias(alias)).distinct()


def report_reconciliation(cohort: Cohort) -> DataFrame:
    r1, r2, r3, r4 = case_detail(cohort), qc_rejections(cohort), pending_cases(cohort), automation_inout(cohort)
    a, b = _ids(r1, "_a"), _ids(r2, "_b")
    one_side = a.join(b, a["_a"] == b["_b"], "full_outer").where(F.col("_a").isNull() | F.col("_b").isNull())
    r1_ids = _ids(r1, "_a")
    r3_out = _ids(r3, "_c").join(r1_ids, F.col("_c") == r1_ids["_a"], "left_anti")
    r4_out = _ids(r4, "_d").join(r1_ids, F.col("_d") == r1_ids["_a"], "left_anti")
    loose = cohort.studies.select(F.col("id").alias("_e"), "in_report_type")
    strict_not_loose = (
        r1.where(F.col("report_type") == F.lit(C.ELIGIBLE))
        .join(loose, F.col("study_id") == loose["_e"], "inner")
        .where(F.col("in_report_type") != F.lit(C.ELIGIBLE))
    )
    eqc_over = r2.where(F.col("eqc_rejected_times") > F.col("rejected_reports"))
    mirror = r4.where(
        (F.col("inout_check") == F.lit("True")) != (F.col("out_report_type") == F.lit(C.ELIGIBLE))
    )
    checks = [
        _check("r1_r2_same_studies", one_side),
        _check("r3_within_r1", r3_out),
        _check("r4_within_r1", r4_out),
        _check("strict_implies_loose", strict_not_loose),
        _check("eqc_within_rejections", eqc_over),
        _check("check_mirrors_author", mirror),
    ]
    return reduce(DataFrame.unionByName, checks)
