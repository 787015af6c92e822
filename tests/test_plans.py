"""Physical plans: no Python evaluation, no nested-loop or cartesian join, the month window pushed into the
studies scan, and the logs restricted to the cohort before they are grouped."""

import pytest

from caseflow.plans.cohort import Cohort
from caseflow.plans.cohort import cohort_studies
from caseflow.plans.reports import REPORTS, UNORDERED_REPORTS
from caseflow import queries as Q

import scenario as S


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def cohort(spark, data_dir):
    root = str(data_dir / "sf0.01")
    tables = Q._tables(spark, root)
    return Cohort.build(tables, Q.DEPLOYMENT, S.CONFIG.as_of.replace(year=2026, month=12))


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_plans_stay_in_the_jvm(cohort, name):
    text = plan_text(REPORTS[name](cohort))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_only_rows_for_readers_are_sorted(cohort, name):
    assert "rangepartitioning" in plan_text(REPORTS[name](cohort))
    assert "rangepartitioning" not in plan_text(UNORDERED_REPORTS[name](cohort))


def test_month_window_reaches_the_scan(spark, data_dir):
    tables = Q._tables(spark, str(data_dir / "sf0.01"))
    text = plan_text(cohort_studies(tables, Q.DEPLOYMENT, S.CONFIG.as_of.replace(year=2026, month=12)))
    scan = [line for line in text.splitlines() if "studies.parquet" in line][0]
    assert "GreaterThanOrEqual(created_at" in scan and "LessThan(created_at" in scan


def test_logs_are_restricted_before_grouping(cohort):
    assert "LeftSemi" in plan_text(cohort.log("study_statuses", "study_fk"))
    assert "LeftSemi" in plan_text(cohort.report_log("report_qcs"))
