"""Jobs over more than one month or tenant, and the laws between the reports, worked by hand from the small hospital month."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseflow.plans import reconcile as RC
from caseflow.plans import rollups as RU
from caseflow.plans.cohort import Cohort, monthly_cohort_studies, multi_tenant_cohort_studies
from caseflow.plans.reports import case_detail, pending_cases

import scenario as S

JANUARY, FEBRUARY = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


@pytest.fixture(scope="module")
def tables(spark):
    return S.tables(spark)


def test_rule_audit(tables):
    rows = RU.eligibility_rule_audit(tables["studies"], tables["reports"], S.CONFIG).collect()
    got = Counter((r.studies, r.multi_procedure, r.strict_eligible, r.loose_eligible, r.automated) for r in rows)
    # Five single brain scans, of which automation wrote one; brain with sinuses; a spine; a barium study; no rules at all.
    assert got == {(5, 0, 5, 5, 1): 1, (1, 1, 0, 1, 0): 1, (1, 0, 1, 1, 0): 1, (1, 0, 0, 0, 0): 2}


def test_automation_by_month(tables):
    rows = RU.automation_monthly_trend(tables["studies"], tables["reports"], S.CONFIG).collect()
    got = {r.month: (r.studies, r.loose_eligible, r.automated, r.automated_eligible, r.automated_share) for r in rows}
    assert got == {JANUARY: (1, 1, 0, 0, 0.0), FEBRUARY: (8, 6, 1, 1, pytest.approx(1 / 6))}


def test_tenants_side_by_side(tables):
    studies = multi_tenant_cohort_studies(tables, S.CONFIG, ("acme", "other"), S.CONFIG.as_of)
    rows = case_detail(Cohort.build(tables, S.CONFIG, S.CONFIG.as_of, studies=studies, tags=("tenant",))).collect()
    assert sorted((r.tenant, r.study_id) for r in rows) == [*(("acme", i) for i in range(1, 6)), ("other", 8)]


def test_all_months_at_once(tables):
    rows = case_detail(Cohort.build(tables, S.CONFIG, None, studies=monthly_cohort_studies(tables, S.CONFIG), tags=("report_month",))).collect()
    assert sorted((r.report_month, r.study_id) for r in rows) == [(JANUARY, 6), *((FEBRUARY, i) for i in (1, 2, 3, 4, 5, 7))]


def test_laws_between_reports(tables, monkeypatch):
    cohort = Cohort.build(tables, S.CONFIG, S.CONFIG.as_of)
    # Made-up fault: the two pending studies get ids that no other report knows.
    monkeypatch.setattr(RC, "pending_cases", lambda c: pending_cases(c).withColumn("study_id", F.col("study_id") + 100))
    got = {r.check_name: r.violations for r in RC.report_reconciliation(cohort).collect()}
    assert len(got) == 6 and got.pop("r3_within_r1") == 2 and set(got.values()) == {0}
