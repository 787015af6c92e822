"""Per-study attributes derived from the ``studies`` row alone: procedure name and count, display modality,
eligibility under both rules, age group and organ. All are narrow projections: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.config import ReportConfig, AUTOMATABLE_PROCEDURES
from caseflow.functions import labels as L
from caseflow.functions.rules import with_rules_columns


def with_study_attributes(studies: DataFrame, procedures=AUTOMATABLE_PROCEDURES) -> DataFrame:
    """Add the rules columns, ``report_type`` (strict), ``in_report_type`` (loose), ``patient_type``, ``organ``."""
    return with_rules_columns(studies).withColumns(
        {
            "report_type": L.strict_eligibility(F.col("study_name"), F.col("study_count"), procedures),
            "in_report_type": L.loose_eligibility(F.col("study_name"), procedures),
            "patient_type": L.age_group(F.col("patient_age")),
            "organ": L.organ(F.col("study_name")),
        }
    )


def study_rules_parse(studies: DataFrame) -> DataFrame:
    return with_rules_columns(studies).select(
        F.col("id").alias("study_id"), "study_name", "study_count", "mod_study_code", "modality"
    )


def study_eligibility(studies: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    procedures = cfg.procedures if cfg else AUTOMATABLE_PROCEDURES
    return with_study_attributes(studies, procedures).select(
        F.col("id").alias("study_id"), "study_name", "study_count", "report_type", "in_report_type"
    )


def patient_age_group(studies: DataFrame) -> DataFrame:
    return studies.select(
        F.col("id").alias("study_id"),
        "patient_age",
        L.age_digits_value(F.col("patient_age")).alias("age_digits_value"),
        L.age_group(F.col("patient_age")).alias("patient_type"),
    )


def study_organ(studies: DataFrame) -> DataFrame:
    return with_rules_columns(studies).select(
        F.col("id").alias("study_id"), "study_name", L.organ(F.col("study_name")).alias("organ")
    )
