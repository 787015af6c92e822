"""Jobs of the reading desk and of those who repair or hand out data, on small rows made up for the test."""

import csv
import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caseflow.operators.quantiles import exact_median
from caseflow.plans.changes import published_changes, snapshot_changes
from caseflow.plans.refresh_history import stale_report_periods
from caseflow.plans.reports import REPORTS
from caseflow.plans.status import hourly_open_backlog, status_dwell_times
from caseflow.plans.turnaround import automation_turnaround_comparison
from caseflow.sinks.quarantine import quarantine_bad_rows, read_bad_rows
from caseflow.sinks.sheets import current_sheet, export_report_sheets, write_sheet
from caseflow.sinks.snapshots import SnapshotStore
from caseflow.sources.local_time import land_local_tables, to_local_time

import scenario as S

CELLS = "study_id long, a string, b double"


def test_changes_between_snapshots(spark):
    before = [(1, "x", 1.0), (2, "x", 1.0), (3, None, 1.0), (4, "x", 1.0), (4, "x", 1.0), (5, "x", 1.0), (5, "y", 2.0), (None, "x", 1.0), (8, "a", 1.0), (8, "b", 2.0)]
    after = [(1, "x", 1.0), (3, None, None), (4, "x", 1.0), (5, "y", 2.0), (5, "x", 1.0), (6, None, None), (None, "y", 1.0), (8, "b", 1.0), (8, "a", 2.0)]
    got = snapshot_changes(spark.createDataFrame(before, CELLS), spark.createDataFrame(after, CELLS)).collect()
    assert {tuple(r[:4]): r[4] for r in got} == {
        (2, "removed", 1, 0): None, (3, "changed", 1, 1): ["b"], (4, "changed", 2, 1): [], (6, "added", 0, 1): None,
        (None, "changed", 1, 1): ["a"], (8, "changed", 2, 2): []}


def test_changes_need_equal_columns(spark):
    with pytest.raises(ValueError, match="different columns"):
        snapshot_changes(spark.createDataFrame([], CELLS), spark.createDataFrame([], "study_id long"))


def test_changes_of_the_last_publish(spark, scratch):
    store = SnapshotStore(spark, scratch)
    for value in ("old", "x", "y"):
        assert value != "x" or published_changes(store, "t") is None
        store.publish(spark.createDataFrame([(1, value, 1.0)], CELLS), "t")
    assert [tuple(r) for r in published_changes(store, "t").collect()] == [(1, "changed", 1, 1, ["a"])]


def test_backlog_counts_each_study_once(spark):
    studies = [(1, 1, S.t("02-01 08:10:00")), (2, 1, S.t("02-01 08:50:00")), (3, 1, S.t("02-01 10:00:00")), (4, None, S.t("02-01 08:00:00"))]
    s = spark.createDataFrame(studies, "id long, client_fk long, created_at timestamp_ntz")
    log = [(1, "COMPLETED", S.t("02-01 09:00:00")), (1, "DELETED", S.t("02-01 12:00:00")), (3, "MERGED", S.t("02-01 07:00:00")),
           (2, "completed", S.t("02-01 09:00:00")), (None, "MERGED", S.t("02-01 09:00:00")), (77, "MERGED", S.t("02-01 09:00:00"))]
    statuses = spark.createDataFrame(log, "study_fk long, status string, created_at timestamp_ntz")
    branches = spark.createDataFrame([(1, "North")], "id long, client_name string")
    got = {(r.client_id, r.hour_start.hour): (r.client_name, r.arrived, r.closed, r.open_at_end) for r in hourly_open_backlog(s, branches, statuses).collect()}
    assert got == {(1, 8): ("North", 2, 0, 2), (1, 9): ("North", 0, 1, 1), (1, 10): ("North", 1, 1, 1), (None, 8): (None, 1, 0, 1)}


def test_dwell_times_run_to_the_next_event(spark):
    log = [(1, "CREATED", S.t("02-01 08:00:00"), 5), (1, "CREATED", S.t("02-01 08:00:00"), 6), (1, "ASSIGNED", S.t("02-01 08:30:00"), None),
           (1, "ASSIGNED", S.t("02-01 09:30:00"), None), (77, "ASSIGNED", S.t("02-01 09:00:00"), None), (None, "ASSIGNED", S.t("02-01 09:00:00"), None)]
    statuses = spark.createDataFrame(log, "study_fk long, status string, created_at timestamp_ntz, by_user_fk long")
    got = {(r.modality, r.status): tuple(r[2:]) for r in status_dwell_times(statuses, S.tables(spark)["studies"]).collect()}
    assert got == {("CT", "CREATED"): (1, 1, 30.0, 30.0, 30.0), ("CT", "ASSIGNED"): (2, 1, 60.0, 60.0, 60.0), (None, "ASSIGNED"): (1, 0, None, None, None)}


def test_stale_periods(spark):
    def at(hour):
        return S.t(f"02-01 {hour:02d}:00:00")

    runs = [(1, "failed", None), (2, "published", "f"), (3, "failed", "f"), (4, "skipped_empty", None), (5, "published", "f"), (6, "published", "f"), (9, "failed", "f")]
    rows = [(i, "acme", "case_detail", status, at(i), stamp) for i, status, stamp in runs] + [(1, "acme", "pending_cases", "published", at(1), None)]
    history = spark.createDataFrame(rows, "run_id long, tenant string, report string, status string, refreshed_at timestamp_ntz, freshness_stamp string")
    got = sorted(tuple(r[2:]) for r in stale_report_periods(history).collect())
    assert got == [(1, at(1), at(2), None, 1, 1, 0), (3, at(3), at(5), at(2), 2, 1, 1), (9, at(9), None, at(6), 1, 1, 1)]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_local_times_follow_the_zone_of_each_date(spark, session_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.sql("""SELECT * FROM VALUES (1, timestamp_ntz'2024-01-15 12:00:00.000001', timestamp'2024-01-15 12:00:00Z'),
                          (2, timestamp_ntz'2024-07-31 18:30:00', timestamp'2024-11-03 05:30:00Z'), (3, null, null) AS t(id, wall, instant)""")
        india = to_local_time(df, "Asia/Kolkata").select(F.col("wall").cast("string"), F.col("instant").cast("string")).collect()
        berlin = to_local_time(df, "Europe/Berlin").select(F.col("wall").cast("string"), F.col("instant").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in india] == [("2024-01-15 17:30:00.000001", "2024-01-15 17:30:00"), ("2024-08-01 00:00:00", "2024-11-03 11:00:00"), (None, None)]
    assert [tuple(r) for r in berlin] == [("2024-01-15 13:00:00.000001", "2024-01-15 13:00:00"), ("2024-07-31 20:30:00", "2024-11-03 06:30:00"), (None, None)]


def test_landed_tables_feed_the_reports(spark, scratch):
    t = S.tables(spark)
    landed = land_local_tables({n: t[n] for n in ("studies", "mod_studies")}, "Asia/Kolkata", scratch + "/local")
    assert landed["studies"].where("id = 7").first().created_at == S.t("02-21 05:30:00") and landed["mod_studies"].count() == 1
    with pytest.raises(ValueError, match="unknown tables: x"):
        land_local_tables({"x": t["studies"]}, "UTC", scratch)


def sheet_rows(folder):
    """What a spreadsheet makes of the files, in name order."""
    rows = []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with open(path, newline="", encoding="utf-8") as f:
            header, *more = csv.reader(f)
            rows += more
    return header, rows


def test_delimited_text_keeps_every_value(spark, scratch):
    odd = ['a,b', 'say "hi"', "two\nlines", "dos\r\nlines", " spaces ", "é ü ß", "\\", '\\"', "", None, '"', "#x", "tab\t"]
    rows = [(i, v, dt.datetime(2024, 2, 1, 8, 0, 0, 500000 * (i % 2)), dt.date(2024, 2, 1)) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "i long, text string, at timestamp_ntz, day date").orderBy(F.desc("i"))
    assert write_sheet(df, scratch + "/sheet") == len(odd)
    header, got = sheet_rows(scratch + "/sheet")
    assert header == ["i", "text", "at", "day"]
    assert got == [[str(i), v or "", "2024-02-01 08:00:00" + ".5" * (i % 2), "2024-02-01"] for i, v in reversed(list(enumerate(odd)))]


def test_sheets_are_replaced_only_as_a_whole(spark, scratch):
    store = SnapshotStore(spark, scratch)
    tables = S.tables(spark)
    got = [tuple(r) for r in export_report_sheets(tables, S.CONFIG, store).collect()]
    assert got == [("case_detail", "written", 5), ("qc_rejections", "written", 5), ("pending_cases", "written", 2), ("automation_inout", "written", 3)]
    first = {name: current_sheet(store, name) for name in REPORTS}
    header, rows = sheet_rows(first["case_detail"].removeprefix("file:"))
    assert header[0] == "study_date" and [r[3] for r in rows] == ["2", "1", "3", "4", "5"]

    def broken(cohort):
        return REPORTS["case_detail"](cohort).withColumn("order_id", F.raise_error(F.lit("no disk")).cast("string"))

    changed = {"case_detail": broken, "pending_cases": lambda c: REPORTS["pending_cases"](c).limit(0), "qc_rejections": REPORTS["qc_rejections"]}
    again = [tuple(r) for r in export_report_sheets(tables, S.CONFIG, store, reports=changed).collect()]
    assert again == [("case_detail", "failed", None), ("pending_cases", "skipped_empty", 0), ("qc_rejections", "written", 5)]
    assert [current_sheet(store, n) == first[n] for n in ("case_detail", "pending_cases", "qc_rejections")] == [True, True, False]


def test_bad_rows_of_all_runs_stay_readable(spark, scratch):
    metrics = [(1, S.t("02-01 07:00:00"), S.t("02-01 10:00:00"), 180.0), (77, S.t("02-01 07:00:00"), None, 5.0), (77, S.t("02-01 07:00:00"), None, 5.0)]
    tables = S.tables(spark, tat_metrics=metrics)
    first, second = quarantine_bad_rows(tables, scratch), quarantine_bad_rows(tables, scratch)
    rows = read_bad_rows(spark, scratch)
    assert first != second and rows.where(F.col("run_id") == first).count() == rows.where(F.col("run_id") == second).count()
    got = sorted((r.source, r.issue, r.parent_key) for r in rows.where(F.col("run_id") == second).collect())
    assert got == [("report_qcs.report_fk", "orphan", 999)] + 2 * [("tat_metrics.study_id", "missing_completion", 77)] + 2 * [("tat_metrics.study_id", "orphan", 77)]
    record = json.loads(rows.where("issue = 'missing_completion'").first().record)
    assert record == {"study_id": 77, "created_datetime": "2024-02-01T07:00:00.000000", "tat_min": 5.0}


def test_exact_median_of_groups_in_pieces(spark):
    import random
    import statistics

    r = random.Random(4)
    rows = [(g, r.choice([round(r.random() * 50, 1), 7.0, None])) for g in ("a", None, "b") for _ in range(301 if g == "a" else 200)] + [("c", None), ("d", 1.0), ("d", 2.0)]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # several pieces, as large tables have
    try:
        got = {r.g: r.median for r in exact_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    finally:
        spark.conf.set(key, before)
    assert got == {g: pytest.approx(statistics.median(v for k, v in rows if k == g and v is not None)) for g in ("a", "b", None, "d")}


def test_automation_compared_with_people(spark):
    metrics = [(1, None, None, 200.0), (1, None, None, 10.0), (3, None, None, 50.0), (5, None, None, None)]
    t = S.tables(spark, tat_metrics=metrics, reports=[(101, 1, 900, S.t("02-01 10:00:00")), (301, 3, 10, S.t("02-01 10:00:00")), (501, 5, 10, S.t("02-01 10:00:00")),
                                                      (601, 6, None, S.t("02-01 10:00:00"))])
    got = {(r.modality, r.out_report_type): tuple(r[2:]) for r in automation_turnaround_comparison(
        t["studies"], t["reports"], t["tat_metrics"], t["report_qcs"], (900,)).collect()}
    assert got == {("CT", "BIONIC"): (1, 1, 200.0, 200.0, 1, 1), ("CT", "NON-BIONIC"): (1, 1, 50.0, 50.0, 0, 0), ("MRI", "NON-BIONIC"): (1, 0, None, None, 0, 0)}
