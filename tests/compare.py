"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

from caseflow.sources.schemas import TABLE_NAMES

SQL_DIR = Path(__file__).resolve().parents[1] / "caseflow" / "plans" / "sql"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def _key(r):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in r)


def assert_same(spark_df, con, sql: str, order_by: tuple[str, ...] = (), max_show: int = 5) -> int:
    """Assert the Spark frame and the SQL give the same columns and the same multiset of rows, and, with
    ``order_by``, the same sequence of those sort columns. Returns the row count."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n sql   {d_cols}"
    if order_by:
        idx = [s_cols.index(c) for c in order_by]
        s_seq = [tuple(r[i] for i in idx) for r in s_rows]
        d_seq = [tuple(r[i] for i in idx) for r in d_rows]
        assert s_seq == d_seq, "sort order differs"
    s_rows, d_rows = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    if s_rows != d_rows:
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = [r for r in s_rows if r not in d_set][:max_show]
        only_d = [r for r in d_rows if r not in s_set][:max_show]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} sql {len(d_rows)}\n only spark: {only_s}\n only sql: {only_d}"
        )
    return len(s_rows)
