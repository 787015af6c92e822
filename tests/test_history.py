"""Timelines, prior studies, workload and forecast on small rows made up for the test."""

import datetime as dt

from caseflow.plans.forecast import study_arrival_forecast
from caseflow.plans.history import patient_prior_studies, reader_monthly_workload, study_timeline

import scenario as S


def test_timeline_joins_all_logs(spark):
    rows = study_timeline(S.tables(spark)).where("study_id = 1").orderBy("event_no").collect()
    assert [r.event_no for r in rows] == list(range(1, len(rows) + 1))
    got = [(r.event_at.strftime("%H:%M"), r.source, r.event, r.report_id, r.user_id, r.person) for r in rows]
    assert got == [
        ("00:00", "studies", None, None, None, None), ("07:00", "study_statuses", "CREATED", None, None, None),
        ("07:10", "ai_study_logs", "low quality", None, None, None), ("07:20", "ai_study_logs", "unsupported view", None, None, None),
        ("08:00", "study_statuses", "ASSIGNED", None, None, None), ("09:00", "study_statuses", "ASSIGNED", None, None, None),
        ("10:00", "reports", None, 101, 10, "Ada One"), ("10:00", "study_statuses", "REPORTED", None, 10, "Ada One"),
        ("10:01", "ai_model_responses", "abnormal", 101, None, None), ("10:10", "report_qcs", "REJECTED", 101, None, "Mia"),
        ("10:20", "report_qcs", "EQC_REJECTED", 101, None, "Lee"), ("10:30", "reports", None, 102, 900, "Auto Reader"),
        ("10:30", "study_statuses", "REPORTED", None, 900, "Auto Reader"), ("10:31", "ai_model_responses", "normal", 102, None, None),
        ("10:32", "ai_model_responses", "No Classification Found", 102, None, None), ("10:40", "report_qcs", "APPROVED", 102, None, "Zed"),
        ("11:00", "study_statuses", "COMPLETED", None, None, None)]


def test_repeated_events_count_once(spark):
    row = (3, 7, S.t("02-10 20:00:00"))
    t = S.tables(spark, ai_study_logs=[row, row, (3, 8, row[2])])
    assert study_timeline(t).where("source = 'ai_study_logs'").count() == 1  # neither reason is known


def test_prior_studies(spark):
    def study(i, day, patient, modality, branch=1):
        return (i, branch, S.t(f"02-{day:02d} 09:00:00"), "O", patient, "40", modality, None)

    studies = [study(1, 1, "MR1", "CT"), study(2, 2, " mr1 ", "MRI", 2), study(3, 3, "MR1", "CT"), study(4, 4, "MR1", "CT"), study(5, 9, "MR1", None),
               study(6, 1, " ", "CT"), study(7, 2, "", "CT"), study(8, 3, None, "CT"), study(9, 1, "MR1", "CT", 3)]
    reports = [(i * 10, i, 10, S.t("02-20 09:00:00")) for i in (1, 2, 4, 6, 7, 9)] + [(11, 1, 10, S.t("02-20 10:00:00"))]
    got = {r.study_id: tuple(r[3:]) for r in patient_prior_studies(S.tables(spark, studies=studies, reports=reports), "acme").collect()}
    nothing = (0, None, None, None, None)
    assert got == {1: nothing, 2: (1, 1, None, None, None), 3: (2, 2, 1, 11, 2), 4: (2, 2, 1, 11, 3), 5: (3, 4, None, None, None), 6: nothing, 7: nothing, 8: nothing}


def test_workload_pays_each_study_once(spark):
    reports = [(1, 1, 10, S.t("02-01 08:00:00")), (2, 1, 10, S.t("02-01 19:59:00")), (3, 3, 10, S.t("02-02 08:00:00")), (4, 3, None, S.t("02-02 20:00:00")),
               (5, 77, 10, S.t("03-01 08:00:00")), (6, 1, 10, None)]
    t = S.tables(spark, reports=reports)
    got = {(r.month.month, r.rad_fk, r.modality, r.timeframe[:3]): tuple(r[4:]) for r in reader_monthly_workload(t["reports"], t["studies"], t["ancillaries"]).collect()}
    assert got == {(2, 10, "CT", "8AM"): ("Ada One", 3, 2, 1), (2, None, "CT", "8PM"): (None, 1, 1, 1), (3, 10, None, "8AM"): ("Ada One", 1, 1, 1)}


def test_forecast_is_the_mean_of_past_hours(spark):
    start = dt.date(2024, 2, 29)
    at = [("CT", S.t(f"02-{d:02d} 09:30:00")) for d in range(1, 29) for _ in range(1 + d % 2)] + [("MRI", S.t("01-05 10:00:00")), (None, S.t("02-28 00:00:00")), ("US", S.t("02-29 00:00:00"))]
    studies = spark.createDataFrame([(i, m, None, t) for i, (m, t) in enumerate(at)], "id long, modalities string, rules string, created_at timestamp_ntz")
    rows = study_arrival_forecast(studies, start).collect()
    assert len(rows) == 3 * 14 * 24 == len({(r.modality, r.hour_start) for r in rows})
    assert min(r.hour_start for r in rows) == dt.datetime(2024, 2, 29) and max(r.hour_start for r in rows) == dt.datetime(2024, 3, 13, 23)
    got = {(r.modality, r.hour_start.hour): r.expected_studies for r in rows if r.expected_studies}
    assert got == {("CT", 9): 42 / 28, (None, 0): 1 / 28}
