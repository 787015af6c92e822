"""Partitions follow the size of the tables, so that no task holds more of larger ones."""

import pytest

import scenario as S
from caseflow.operators import keys
from caseflow.plans import validation
from caseflow.plans.history import study_timeline
from caseflow.plans.status import status_dwell_times
from caseflow.sinks import quarantine
from caseflow.streaming import incremental

SETTING = "spark.sql.shuffle.partitions"


@pytest.fixture()
def one_row_a_task(monkeypatch):
    monkeypatch.setattr(keys, "ROWS_A_TASK", 1)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def seen_by(monkeypatch, spark, module, name):
    """The number of partitions that holds whenever ``name`` is called."""
    seen, real = [], getattr(module, name)

    def spy(*args, **kw):
        seen.append(int(spark.conf.get(SETTING)))
        return real(*args, **kw)

    monkeypatch.setattr(module, name, spy)
    return seen


def test_timeline_broadcasts_no_log(spark):
    assert not [line for line in plan(study_timeline(S.tables(spark))).splitlines() if "BroadcastHashJoin [report_fk" in line]


def test_dwell_times_shuffle_the_log_once_by_size(spark, one_row_a_task):
    t = S.tables(spark)
    n = t["study_statuses"].count()
    text = plan(status_dwell_times(t["study_statuses"], t["studies"]))
    assert n > 4 and f", {n}), REPARTITION_BY_NUM" in text and text.count("hashpartitioning(study_fk") == 1


def test_profile(spark, monkeypatch, one_row_a_task):
    t, before = S.tables(spark), spark.conf.get(SETTING)
    seen = seen_by(monkeypatch, spark, validation, "materialize")
    validation.source_table_profile(t)
    assert seen == [max(df.count() * len(df.columns) for df in t.values())] and spark.conf.get(SETTING) == before


def test_quarantine(spark, scratch, monkeypatch, one_row_a_task):
    t, before = S.tables(spark), spark.conf.get(SETTING)
    seen = seen_by(monkeypatch, spark, quarantine, "bad_rows")
    quarantine.quarantine_bad_rows(t, scratch)
    assert seen == [t["study_statuses"].count()] and spark.conf.get(SETTING) == before


def test_incremental_refresh(spark, scratch, monkeypatch, one_row_a_task):
    t, before, sources = S.tables(spark), spark.conf.get(SETTING), {}
    for name in incremental.TOUCH_KEYS:
        sources[name] = f"{scratch}/{name}"
        t[name].write.parquet(sources[name])
    seen = seen_by(monkeypatch, spark, incremental, "_record_touched")
    incremental.refresh_case_detail(spark, sources, S.CONFIG, f"{scratch}/state")
    assert seen == [t["study_statuses"].count()] and spark.conf.get(SETTING) == before
