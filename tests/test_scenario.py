"""The four reports on the hand-worked month: rows, order and the values worked out by hand."""

import datetime as dt
from dataclasses import replace

import pytest

from caseflow.plans.cohort import Cohort, resolve_as_of
from caseflow.plans.reports import (
    AUTOMATION_INOUT_COLUMNS, CASE_DETAIL_COLUMNS, PENDING_COLUMNS, QC_REJECTION_COLUMNS,
    automation_inout, case_detail, pending_cases, qc_rejections,
)

import scenario as S


def build(spark, cfg=S.CONFIG, **changes):
    return Cohort.build(S.tables(spark, **changes), cfg, cfg.as_of)


@pytest.fixture(scope="module")
def cohort(spark):
    return build(spark)


def test_case_detail(cohort):
    df = case_detail(cohort)
    assert tuple(df.columns) == CASE_DETAIL_COLUMNS
    rows = df.collect()
    assert [r.study_id for r in rows] == [2, 1, 3, 4, 5]
    got = {r.study_id: (r.modality, r.report_type, r.reported_as, r.activated_hour, r.tat_breach, r.classification,
                        r.patient_type) for r in rows}
    assert got == {
        2: ("XRAY Special", "NON-BIONIC", "NON-BIONIC", 20, 1, "No Classification Found", "Pediatric"),
        1: ("CT", "BIONIC", "BIONIC", 7, 0, "normal", "Elder"),
        3: ("CT", "NON-BIONIC", "NON-BIONIC", None, 0, "No Classification Found", "Elder"),
        4: ("MRI", "NON-BIONIC", "NON-BIONIC", None, 0, "No Classification Found", "Pediatric"),
        5: ("MRI", "BIONIC", "NON-BIONIC", None, 0, "No Classification Found", "Elder"),
    }
    one = next(r for r in rows if r.study_id == 1)
    assert one.study_link == "L/1" and one.tat_applicable is True and one.date_hour == "2024-02-01 07:00:00"
    assert one.timeframe == "8PM - 8AM" and one.study_date == dt.date(2024, 2, 1)
    three = next(r for r in rows if r.study_id == 3)
    assert three.timeframe == "8PM - 8AM" and three.date_hour is None and three.tat_minutes is None


def test_qc_rejections(cohort):
    df = qc_rejections(cohort)
    assert tuple(df.columns) == QC_REJECTION_COLUMNS
    rows = df.collect()
    assert [r.study_id for r in rows] == [2, 1, 3, 4, 5]
    assert [r.activated_hour for r in rows] == [20, 8, 20, None, 11]
    one = next(r for r in rows if r.study_id == 1)
    assert (one.rejected_reports, one.eqc_rejected_times, one.eqc_rejected) == (2, 1, True)
    assert one.rejection_time == S.t("02-01 10:20:00") and one.rejected_rad_name == "Ada One"
    assert one.qc_name == "Zed" and one.last_completed_rad == "Auto Reader"
    assert one.reject_count == one.rejection_frequency == 2 and one.last_reported_at == one.completed_at
    for r in rows:
        if r.study_id != 1:
            assert (r.rejected_reports, r.eqc_rejected_times, r.eqc_rejected) == (0, 0, False)
            assert r.rejected_rad_name is None and r.qc_name is None and r.rejection_time is None
    assert next(r for r in rows if r.study_id == 2).last_completed_rad is None


def test_pending_cases(cohort):
    df = pending_cases(cohort)
    assert tuple(df.columns) == PENDING_COLUMNS
    rows = df.collect()
    assert [(r.study_id, r.activated_at, r.timeframe, r.status) for r in rows] == [
        (3, S.t("02-10 19:59:00"), "8AM - 8PM", "PENDING"),
        (4, None, "8PM - 8AM", "PENDING"),
    ]


def test_automation_inout(cohort):
    df = automation_inout(cohort)
    assert tuple(df.columns) == AUTOMATION_INOUT_COLUMNS
    rows = df.collect()
    assert [(r.study_id, r.organ, r.inout_check, r.reason_id, r.reason) for r in rows] == [
        (1, "Brain", "True", 2, "unsupported view"),
        (3, "PNS", "False", None, None),
        (5, "Spine", "False", None, None),
    ]
    assert all(r.study_id_copy == r.study_id for r in rows)


def test_repeated_metrics_row_repeats_the_study(spark):
    extra = S.ROWS["tat_metrics"] + [(1, S.t("02-01 07:00:00"), S.t("02-01 12:00:00"), 300.0)]
    c = build(spark, tat_metrics=extra)
    for report in (case_detail, qc_rejections, automation_inout):
        ids = [r.study_id for r in report(c).collect()]
        assert ids.count(1) == 2
    assert [r.study_id for r in pending_cases(c).collect()] == [3, 4]


def test_repeated_mod_studies_row_repeats_only_automation_rows(spark):
    c = build(spark, mod_studies=[(1,), (1,)])
    assert [r.study_id for r in automation_inout(c).collect()].count(1) == 2
    assert [r.study_id for r in case_detail(c).collect()].count(1) == 1


def test_tied_report_times_pick_the_greater_id(spark):
    reports = [(101, 1, 10, S.t("02-01 10:30:00")), (102, 1, 900, S.t("02-01 10:30:00"))] + S.ROWS["reports"][2:]
    c = build(spark, reports=reports)
    one = next(r for r in automation_inout(c).collect() if r.study_id == 1)
    assert one.out_report_type == "BIONIC"


def test_unknown_tenant_gives_empty_reports(spark):
    c = build(spark, cfg=replace(S.CONFIG, tenant="nobody"))
    assert c.rows == 0
    for report in (case_detail, qc_rejections, pending_cases, automation_inout):
        assert report(c).count() == 0


def test_type_defaults_fill_unmatched_values(spark):
    c = build(spark, cfg=replace(S.CONFIG, fill="type_defaults"))
    four = next(r for r in qc_rejections(c).collect() if r.study_id == 4)
    assert four.activated_at == dt.datetime(1970, 1, 1) and four.activated_hour == 0
    assert four.qc_name == "" and four.rejected_rad_name == "" and four.tat_minutes == 0.0
    assert four.date_hour == "1970-01-01 00:00:00" and four.rejected_reports == 0


def test_shuffled_joins_give_the_same_reports(spark, cohort):
    """Spark broadcasts small tables by their size; without that the rows must not change."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in (case_detail, qc_rejections, pending_cases, automation_inout):
            assert sorted(map(str, report(build(spark)).collect())) == sorted(map(str, report(cohort).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_type_defaults_leave_nulls_of_matched_rows(spark):
    """Made-up turnaround row without minutes: it matches, so the value stays unknown."""
    c = build(spark, cfg=replace(S.CONFIG, fill="type_defaults"), tat_metrics=[(4, S.t("02-20 23:59:59"), None, None)])
    four = next(r for r in qc_rejections(c).collect() if r.study_id == 4)
    assert four.tat_minutes is None and four.qc_name == ""


def test_today_is_the_date_of_the_configured_zone(spark):
    cfg = replace(S.CONFIG, as_of="today", timezone="Asia/Kolkata")
    one_at_night = dt.datetime(2024, 2, 19, 19, 30, tzinfo=dt.timezone.utc)
    assert resolve_as_of(S.tables(spark), cfg, cfg.local_time(one_at_night)) == dt.date(2024, 2, 20)
