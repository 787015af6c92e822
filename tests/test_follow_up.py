"""Follow-up views on small rows made up for the test."""

import datetime as dt

from caseflow.config import SLA_RULES
from caseflow.plans.cohort import Cohort
from caseflow.plans.qc import qc_rejection_rollup
from caseflow.plans.refresh_history import refresh_log_history
from caseflow.plans.reports import pending_cases
from caseflow.plans.rollups import pending_age_buckets, qc_rejection_daily_summary
from caseflow.plans.turnaround import unmeasured_completions

import scenario as S


def cohort(spark):
    return Cohort.build(S.tables(spark), S.CONFIG, S.CONFIG.as_of)


def test_age_buckets_include_their_upper_bound(spark):
    got = pending_age_buckets(pending_cases(cohort(spark)), S.t("02-10 20:59:00")).collect()
    assert sorted((r.client_id, r.age_bucket, r.open_studies) for r in got) == [(1, "0-1h", 1), (1, "not activated", 1)]


def test_daily_rejections(spark):
    t = S.tables(spark)
    rows = qc_rejection_daily_summary(cohort(spark).studies, qc_rejection_rollup(t["report_qcs"], t["reports"], t["ancillaries"])).collect()
    assert sum(r.studies for r in rows) == 5
    first = next(r for r in rows if r.study_date == dt.date(2024, 2, 1))
    assert (first.rejected_studies, first.rejections, first.eqc_rejections, first.rejected_share) == (1, 2, 1, 1.0)


def test_last_attempt_of_each_report(spark):
    a, b = S.t("02-01 08:00:00"), S.t("02-01 08:05:00")
    rows = [(1, "acme", "case_detail", "failed", None, a, a, "no disk"), (1, "acme", "case_detail", "failed", None, a, a, "no disk"),
            (1, "acme", "case_detail", "published", 7, a, b, None), (2, "acme", "pending_cases", "failed", None, b, b, "")]
    log = spark.createDataFrame(rows, "run_id long, tenant string, report string, status string, row_count long, "
                                      "refreshed_at timestamp_ntz, logged_at timestamp_ntz, error string")
    stamps = spark.createDataFrame([(1, "case_detail", "x"), (1, "case_detail", None), (9, "case_detail", "y")], "run_id long, target string, label string")
    got = sorted((r.run_id, r.status, r.row_count, r.attempts, r.freshness_stamp, r.error) for r in refresh_log_history(log, stamps).collect())
    assert got == [(1, "published", 7, 2, "x", None), (2, "failed", None, 1, None, "")]


def test_completed_without_turnaround(spark):
    t = S.tables(spark, tat_metrics=[(1, S.t("02-01 07:00:00"), None, None)])
    got = {r.study_id: r for r in unmeasured_completions(t["studies"], t["study_statuses"], t["tat_metrics"], SLA_RULES).collect()}
    assert sorted(got) == [1, 2]
    assert (got[1].has_metrics_row, got[1].log_minutes, got[1].likely_breach) == (True, 180.0, 0)
    assert (got[2].has_metrics_row, got[2].log_minutes, got[2].likely_breach) == (False, 90.0, 1)
