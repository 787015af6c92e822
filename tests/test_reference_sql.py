"""Every job with reference SQL returns what DuckDB computes from the same Parquet tables."""

import pytest

from caseflow import queries as Q
from compare import SQL_DIR, assert_same, duck, sql_text

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
ORDERED = {"case_detail_report", "case_detail_report_first_match_sla", "qc_rejection_report",
           "pending_cases_report", "automation_inout_report", "report_snapshot_publish",
           "incremental_case_detail_refresh"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, tables_dir, con, name):
    df = getattr(Q, name)(spark, tables_dir)
    order = ("client_name", "study_id") if name in ORDERED else ()
    assert_same(df, con, sql_text(name), order_by=order)
