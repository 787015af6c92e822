"""Compaction of a streamed table: readers see the same rows before, during and after it."""

from pathlib import Path

import pytest

from caseflow.streaming.keyed_table import BATCH, KeyedTable


@pytest.fixture()
def table(spark, scratch):
    return KeyedTable(spark, scratch + "/t", ["k"], ["k", "v"])


def add(table, batch, *rows, gone=()):
    frame = table.spark.createDataFrame
    table.upsert(frame(list(rows), "k long, v string"), batch, frame([(k,) for k in gone], "k long") if gone else None)


def rows(table):
    return sorted((r.k is not None, r.k or 0, r.v) for r in table.read().collect())


def test_same_rows_before_and_after(table):
    add(table, 0, (1, "a"), (2, "a"), (None, "n"))
    add(table, 1, (2, "b"), (3, "b"), gone=(1,))
    before = rows(table)
    assert before == [(False, 0, "n"), (True, 2, "b"), (True, 3, "b")]
    table.compact()
    assert rows(table) == before
    table.compact()  # nothing new
    assert rows(table) == before and len(list(Path(table.path, "bases").iterdir())) == 1
    add(table, 2, (1, "back"), (None, "m"), gone=(3,))
    after = [(False, 0, "m"), (True, 1, "back"), (True, 2, "b")]
    assert rows(table) == after
    files = " ".join(table.read().inputFiles())
    assert f"{BATCH}=2" in files and f"{BATCH}=1" not in files and f"{BATCH}=0" not in files
    table.compact()
    assert rows(table) == after
    left = {p.name for p in Path(table.changes_path).iterdir() if p.is_dir()}
    assert left == {f"{BATCH}=2"}  # replaced just now, so readers may still be in it


def test_a_reader_survives_the_switch(table):
    add(table, 0, (1, "a"))
    opened = table.read()
    table.compact()
    assert [tuple(r) for r in opened.collect()] == [(1, "a")]


def test_a_half_written_base_is_ignored(table):
    add(table, 0, (1, "a"))
    add(table, 1, (1, "b"))
    table.spark.createDataFrame([(9, "x")], "k long, v string").write.parquet(f"{table.path}/bases/1-broken")
    Path(table.path, "bases/1-broken/_SUCCESS").unlink()  # as after a stop
    assert rows(table) == [(True, 1, "b")]
    table.compact()
    add(table, 2, (2, "c"))
    assert rows(table) == [(True, 1, "b"), (True, 2, "c")]


def test_files_of_others_stay(table):
    add(table, 0, (1, "a"))
    other = KeyedTable(table.spark, table.path, table.keys, table.columns)
    other.compact()
    add(other, 1, (2, "b"))
    other.compact()
    assert Path(f"{table.changes_path}/{BATCH}=0").exists() and rows(table) == [(True, 1, "a"), (True, 2, "b")]
