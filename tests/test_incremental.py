"""The incremental case detail refresh, fed in two runs, ends with exactly the full report's rows."""

from caseflow import queries as Q
from caseflow.plans.cohort import Cohort, resolve_as_of
from caseflow.plans.reports import case_detail
from caseflow.sources.tables import Tables
from caseflow.streaming.incremental import refresh_case_detail
from test_streaming import land, land_rest, same


def test_two_runs_equal_the_full_report(spark, scratch, data_dir):
    odd = str(data_dir / "odd")
    pending, sources = [], {}
    for i, name in enumerate(Q.INCREMENTAL_INPUTS):
        sources[name] = f"{scratch}/landing/{name}"
        pending += land(f"{odd}/{name}.parquet", sources[name], chunks=2, first=1, seed=i)
    state = f"{scratch}/state"
    refresh_case_detail(spark, sources, Q.DEPLOYMENT, state)
    land_rest(pending)
    got = refresh_case_detail(spark, sources, Q.DEPLOYMENT, state)
    tables = Tables(spark, odd)
    want = case_detail(Cohort.build(tables, Q.DEPLOYMENT, resolve_as_of(tables, Q.DEPLOYMENT)))
    same(got, want)
