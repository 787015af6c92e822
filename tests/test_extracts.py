"""Streamed jobs run again over input folders whose files were added to, replaced and renamed."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from caseflow import queries as Q
from caseflow.operators.logs import status_milestones
from caseflow.sources.tables import Tables
from test_streaming import same


@pytest.fixture()
def rows(data_dir):
    table = pq.read_table(str(data_dir / "odd" / "study_statuses.parquet"))
    return table.take(np.random.default_rng(5).permutation(table.num_rows))


def test_milestones_follow_replaced_files(spark, scratch, rows):
    folder, third = f"{scratch}/study_statuses.parquet", rows.num_rows // 3
    os.makedirs(folder)

    def check():
        got = Q.streaming_status_milestones(spark, scratch)
        assert got.count() > 0
        same(got, status_milestones(Tables(spark, scratch)["study_statuses"]).select(*got.columns))
        return got.inputFiles()[0].split("/table/")[0]

    pq.write_table(rows.slice(0, third), f"{folder}/a.parquet")
    first = check()
    pq.write_table(rows.slice(third, third), f"{folder}/b.parquet")
    assert check() == first  # only the new file was read
    pq.write_table(rows, f"{folder}/a.parquet")  # a fuller extract under the old name
    os.remove(f"{folder}/b.parquet")
    second = check()
    assert second != first
    os.rename(f"{folder}/a.parquet", f"{folder}/c.parquet")
    assert check() not in (first, second)
