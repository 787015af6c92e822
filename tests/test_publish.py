"""Snapshot publishing and the refresh run: create, replace, keep or replace on empty, a failing write, a
failing report, and a rerun."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from caseflow.plans.reports import REPORTS
from caseflow.sinks.refresh import latest_freshness, read_report, refresh_reports
from caseflow.sinks.snapshots import FAILED, PUBLISHED, SKIPPED_EMPTY, SnapshotStore

import scenario as S


def test_publish_replace_and_keep_on_empty(spark, scratch):
    store = SnapshotStore(spark, scratch)
    assert store.current("t") is None
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, v string")
    assert store.publish(first, "t").status == PUBLISHED
    assert sorted(store.current("t").collect()) == sorted(first.collect())
    second = spark.createDataFrame([(3, "c")], "k long, v string")
    assert store.publish(second, "t").row_count == 1
    assert [tuple(r) for r in store.current("t").collect()] == [(3, "c")]
    empty = second.where(F.lit(False))
    out = store.publish(empty, "t")
    assert (out.status, out.row_count) == (SKIPPED_EMPTY, 0)
    assert [tuple(r) for r in store.current("t").collect()] == [(3, "c")]
    assert store.publish(empty, "t", on_empty="replace").status == PUBLISHED
    assert store.current("t").count() == 0


def test_the_last_publish_is_current_whatever_the_clock_says(spark, scratch):
    store = SnapshotStore(spark, scratch)
    noon = dt.datetime(2024, 2, 20, 12, 0, 0)
    for value, at in enumerate((noon, noon, noon, noon - dt.timedelta(minutes=30))):
        store.publish(spark.createDataFrame([(value,)], "k long"), "t", refreshed_at=at)
        assert [r.k for r in store.current("t").collect()] == [value]


def test_failed_write_keeps_previous_snapshot(spark, scratch):
    store = SnapshotStore(spark, scratch)
    store.publish(spark.createDataFrame([(1,)], "k long"), "t")
    broken = spark.createDataFrame([(0,)], "k long").select(F.raise_error(F.lit("boom")).cast("long").alias("k"))
    out = store.publish(broken, "t")
    assert out.status == FAILED and "boom" in out.error
    assert [r.k for r in store.current("t").collect()] == [1]
    statuses = [r.status for r in store.log().orderBy("run_id").collect()]
    assert statuses == [PUBLISHED, FAILED]


def test_refresh_run_survives_a_failing_report_and_stamps(spark, scratch):
    store = SnapshotStore(spark, scratch)
    tables = S.tables(spark)
    now = dt.datetime(2024, 2, 20, 12, 0, 0)
    out = {r.report: r for r in refresh_reports(spark, tables, S.CONFIG, store, now=now).collect()}
    assert {k: (v.status, v.row_count) for k, v in out.items()} == {
        "case_detail": (PUBLISHED, 5), "qc_rejections": (PUBLISHED, 5),
        "pending_cases": (PUBLISHED, 2), "automation_inout": (PUBLISHED, 3),
    }
    assert [r.study_id for r in read_report(store, "case_detail").collect()] == [2, 1, 3, 4, 5]

    def boom(cohort):
        raise RuntimeError("report failed")

    failing = dict(REPORTS, qc_rejections=boom)
    later = dt.datetime(2024, 2, 20, 13, 0, 0)
    out2 = {r.report: r.status for r in refresh_reports(spark, tables, S.CONFIG, store, now=later, reports=failing).collect()}
    assert out2 == {"case_detail": PUBLISHED, "qc_rejections": FAILED, "pending_cases": PUBLISHED,
                    "automation_inout": PUBLISHED}
    assert read_report(store, "qc_rejections").count() == 5
    stamps = {r.target: r.label for r in latest_freshness(spark, scratch).collect()}
    assert stamps == {"case_detail": "Last Updated: 2024-02-20 13:00:00", "qc_rejections": "Last Updated: 2024-02-20 13:00:00"}


def test_empty_tenant_keeps_previous_snapshots(spark, scratch):
    store = SnapshotStore(spark, scratch)
    tables = S.tables(spark)
    refresh_reports(spark, tables, S.CONFIG, store)
    out = {r.report: r.status for r in refresh_reports(spark, tables, replace(S.CONFIG, tenant="nobody"), store).collect()}
    assert set(out.values()) == {SKIPPED_EMPTY}
    assert read_report(store, "pending_cases").count() == 2


def test_rerun_publishes_the_same_rows(spark, scratch):
    store = SnapshotStore(spark, scratch)
    tables = S.tables(spark)
    refresh_reports(spark, tables, S.CONFIG, store)
    a = sorted(read_report(store, "qc_rejections").collect())
    refresh_reports(spark, tables, S.CONFIG, store)
    assert sorted(read_report(store, "qc_rejections").collect()) == a
