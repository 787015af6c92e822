"""Rollups of the reports, worked by hand from the small hospital month."""

import pytest

from caseflow.plans import reports as R
from caseflow.plans import rollups as RU
from caseflow.plans.cohort import Cohort
from caseflow.plans.latest import study_latest_classification
from caseflow.plans.qc import qc_rejection_rollup

import scenario as S

NONE = "No Classification Found"


@pytest.fixture(scope="module")
def cohort(spark):
    return Cohort.build(S.tables(spark), S.CONFIG, S.CONFIG.as_of)


def test_daily_volume(cohort):
    got = {(r.study_date.day, r.client_id, r.modality): (r.rows, r.studies, r.with_tat, r.breaches, r.avg_tat_minutes)
           for r in RU.daily_volume_tat_summary(R.case_detail(cohort)).collect()}
    assert got == {(1, 1, "CT"): (1, 1, 1, 0, 180.0), (20, 2, "XRAY Special"): (1, 1, 1, 1, 90.0), (10, 1, "CT"): (1, 1, 0, 0, None),
                   (20, 1, "MRI"): (1, 1, 0, 0, None), (12, 1, "MRI"): (1, 1, 0, 0, None)}


def test_hourly_activations(cohort):
    got = {r.date_hour: (r.timeframe, r.rows, r.studies, r.breaches) for r in RU.hourly_activation_volume(R.case_detail(cohort)).collect()}
    assert got == {"2024-02-01 07:00:00": ("8PM - 8AM", 1, 1, 0), "2024-02-20 20:00:00": ("8PM - 8AM", 1, 1, 1)}


def test_breaches_by_modality(cohort):
    rows = RU.breach_rate_by_modality_shift(R.case_detail(cohort)).collect()
    assert {(r.modality, r.timeframe): (r.rows, r.breaches) for r in rows} == {("CT", "8PM - 8AM"): (1, 0), ("XRAY Special", "8PM - 8AM"): (1, 1)}


def test_pending_backlog(cohort):
    rows = RU.pending_backlog_by_client(R.pending_cases(cohort)).collect()
    assert [(r.client_id, r.open_studies, r.never_active, r.oldest_activated_at) for r in rows] == [(1, 2, 1, S.t("02-10 19:59:00"))]


def test_automation_by_organ_and_reason(cohort):
    inout = R.automation_inout(cohort)
    assert {r.organ: r.studies for r in RU.automation_coverage_by_organ(inout).collect()} == {"Brain": 1, "PNS": 1, "Spine": 1}
    reasons = RU.automation_skip_reason_counts(inout).collect()
    assert sum(r.studies for r in reasons) == 2 and {r.reason for r in reasons} == {None}  # automation read the third one


def test_classification_against_rejection(cohort):
    t = cohort.tables
    per_study = RU.study_classification_and_qc(
        cohort.studies.select("modality", cohort.studies["id"].alias("study_id")),
        study_latest_classification(cohort.latest_reports(), t["ai_model_responses"]), qc_rejection_rollup(t["report_qcs"], t["reports"], t["ancillaries"]))
    got = {(r.modality, r.classification): r.studies for r in RU.ai_classification_distribution(per_study).collect()}
    assert got == {("CT", "normal"): 1, ("CT", NONE): 1, ("MRI", NONE): 2, ("XRAY Special", NONE): 1}
    got = {r.classification: (r.studies, r.reviewed_studies, r.rejected_studies, r.eqc_studies) for r in RU.ai_classification_vs_rejection(per_study).collect()}
    assert got == {"normal": (1, 1, 1, 1), NONE: (4, 0, 0, 0)}


def test_reporter_and_author_disagree(spark, cohort):
    reports = S.tables(spark, reports=[(101, 1, 10, S.t("02-01 10:00:00"))])["reports"]
    ids = cohort.studies.select(cohort.studies["id"].alias("study_id"), "client_name")
    rows = RU.reported_vs_authored_mismatch(ids, cohort.tables["study_statuses"], reports, (900,)).collect()
    assert [(r.study_id, r.reported_as, r.out_report_type) for r in rows] == [(1, "BIONIC", "NON-BIONIC")]
