"""Streaming jobs over shuffled micro-batches with a restart half-way: once every file has arrived, each table
equals its batch query over the whole input."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from caseflow.operators.logs import status_milestones
from caseflow.plans.latest import latest_report_per_study, latest_skip_reason
from caseflow.plans.qc import qc_rejection_rollup
from caseflow.plans.status import open_studies
from caseflow.plans.turnaround import tat_sla_breach
from caseflow.sources.tables import Tables
from caseflow.streaming import jobs as SJ
from compare import rows_of_spark


def land(src: str, dst: str, chunks: int, first: int, seed: int = 7) -> list:
    """Write the rows of ``src`` in random order as ``chunks`` files; only the first ``first`` now, the rest
    are returned as pending (table, file name) pairs for a later run."""
    table = pq.read_table(src)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    parts = np.array_split(order, chunks)
    os.makedirs(dst, exist_ok=True)
    pending = []
    for i, idx in enumerate(parts):
        piece = table.take(idx)
        if i < first:
            pq.write_table(piece, f"{dst}/part-{i:03d}.parquet")
        else:
            pending.append((piece, f"{dst}/part-{i:03d}.parquet"))
    return pending


def land_rest(pending) -> None:
    for piece, path in pending:
        pq.write_table(piece, path)


def same(a, b):
    ca, ra = rows_of_spark(a)
    cb, rb = rows_of_spark(b.select(*ca))
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(ra, key=key) == sorted(rb, key=key)


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


def _two_runs(spark, scratch, odd, name, run):
    landing = f"{scratch}/landing/{name}"
    pending = land(f"{odd}/{name}.parquet", landing, chunks=5, first=3)
    out, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    run(landing, out, ckpt)
    land_rest(pending)
    return run(landing, out, ckpt)


def test_status_milestones_stream(spark, scratch, odd):
    table = _two_runs(spark, scratch, odd, "study_statuses",
                      lambda src, out, ck: SJ.run_status_milestones(spark, src, out, ck, max_files=1))
    same(table.read(), status_milestones(Tables(spark, odd)["study_statuses"]))


def test_batches_store_only_their_changes(spark, scratch):
    spark.range(9).selectExpr("id study_fk", "'ASSIGNED' status", "timestamp_ntz'2026-01-01' created_at").write.parquet(f"{scratch}/log")
    table = SJ.run_status_milestones(spark, f"{scratch}/log", f"{scratch}/table", f"{scratch}/checkpoint")
    assert table.read().count() == 9
    assert list(Path(f"{scratch}/checkpoint/state").rglob("*.changelog"))


def test_latest_report_stream(spark, scratch, odd):
    table = _two_runs(spark, scratch, odd, "reports",
                      lambda src, out, ck: SJ.run_latest_report(spark, src, out, ck, max_files=1))
    same(table.read(), latest_report_per_study(Tables(spark, odd)["reports"]))


def test_skip_reason_stream(spark, scratch, odd):
    t = Tables(spark, odd)
    table = _two_runs(spark, scratch, odd, "ai_study_logs",
                      lambda src, out, ck: SJ.run_skip_reason_latest(spark, src, t["ai_skip_reasons"], out, ck, max_files=2))
    same(table.read(), latest_skip_reason(t["ai_study_logs"], t["ai_skip_reasons"]))


def test_qc_rollup_stream(spark, scratch, odd):
    t = Tables(spark, odd)
    table = _two_runs(spark, scratch, odd, "report_qcs",
                      lambda src, out, ck: SJ.run_qc_rejection_rollup(spark, src, t["reports"], t["ancillaries"], out, ck,
                                                                       max_files=1))
    same(table.read(), qc_rejection_rollup(t["report_qcs"], t["reports"], t["ancillaries"]))


def test_open_studies_stream_with_statuses_before_studies(spark, scratch, odd):
    t = Tables(spark, odd)
    statuses = land(f"{odd}/study_statuses.parquet", f"{scratch}/landing/study_statuses", chunks=4, first=4)
    assert statuses == []
    pending = land(f"{odd}/studies.parquet", f"{scratch}/landing/studies", chunks=4, first=1)
    out, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    SJ.run_open_studies(spark, f"{scratch}/landing/studies", f"{scratch}/landing/study_statuses", out, ckpt, max_files=1)
    land_rest(pending)
    table = SJ.run_open_studies(spark, f"{scratch}/landing/studies", f"{scratch}/landing/study_statuses", out, ckpt,
                                max_files=1)
    same(table.read(), open_studies(t["studies"], t["study_statuses"]))


def test_hourly_assignments_stream(spark, scratch, odd):
    from pyspark.sql import functions as F

    table = _two_runs(spark, scratch, odd, "study_statuses",
                      lambda src, out, ck: SJ.run_hourly_assignments(spark, src, out, ck, max_files=1))
    s = Tables(spark, odd)["study_statuses"].where(F.col("status") == "ASSIGNED")
    want = s.groupBy(SJ.hour_start(F.col("created_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("assignments"), F.count_distinct("study_fk").alias("studies")
    )
    same(SJ.hourly_assignments_view(table), want)


def test_breach_alerts_stream(spark, scratch, odd):
    from pyspark.sql import functions as F

    t = Tables(spark, odd)
    path = _two_runs(spark, scratch, odd, "tat_metrics",
                     lambda src, out, ck: SJ.run_tat_breach_alerts(spark, src, t["studies"], out, ck, max_files=1))
    want = tat_sla_breach(t["tat_metrics"], t["studies"]).where(F.col("tat_breach") == 1)
    same(spark.read.parquet(path), want)
