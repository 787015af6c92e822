"""What changed between two snapshots of a report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.sinks.snapshots import SnapshotStore


def snapshot_changes(before: DataFrame, after: DataFrame, key: str = "study_id") -> DataFrame:
    """One row per key whose rows differ between two tables of the same columns.

    Rows are compared as a multiset: repeats count, order does not, and NULLs equal each other. ``changed_columns`` names,
    in table order, the columns whose distinct values differ for a key that both tables have; it is empty when only the
    number of repeats differs. Only rows that differ are taken apart into columns.
    """
    if before.columns != after.columns:
        raise ValueError(f"snapshots have different columns: {before.columns} and {after.columns}")
    names = after.columns
    others = [c for c in names if c != key]
    sides = [df.select(F.col(key).alias("key"), F.struct(*others).alias("row"), F.lit(old).alias("old"), F.lit(1 - old).alias("new"))
             for df, old in ((before, 1), (after, 0))]
    rows = sides[0].union(sides[1]).groupBy("key", "row").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    keys = (rows.groupBy("key").agg(F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"), F.count_if(F.col("old") != F.col("new")).alias("differing"))
            .where("differing > 0"))
    # A value stands on one side only if all rows with it do, so every row of a changed key takes part.
    both = keys.where("rows_before > 0 and rows_after > 0").select(F.col("key").alias("changed_key"))
    cells = F.array(*[F.struct(F.lit(i).alias("place"), F.col(f"row.`{c}`").cast("string").alias("value")) for i, c in enumerate(others)])
    values = (rows.join(both, F.col("key").eqNullSafe(F.col("changed_key")), "left_semi").select("key", "old", "new", F.explode(cells).alias("cell"))
              .groupBy("key", "cell.place", "cell.value").agg(F.max(F.col("old") > 0).alias("was"), F.max(F.col("new") > 0).alias("is")))
    labels = F.array(*[F.lit(c) for c in others])
    columns = (values.where(F.col("was") != F.col("is")).groupBy(F.col("key").alias("changed_key"))
               .agg(F.transform(F.array_sort(F.collect_set("place")), lambda i: F.element_at(labels, i + 1)).alias("columns")))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return (keys.join(columns, F.col("key").eqNullSafe(F.col("changed_key")), "left")
            .select(F.col("key").alias(key), change.alias("change"), "rows_before", "rows_after",
                    F.when(change == "changed", F.coalesce("columns", F.array().cast("array<string>"))).alias("changed_columns")))


def published_changes(store: SnapshotStore, target: str, key: str = "study_id") -> DataFrame | None:
    """Changes from the last snapshot but one of ``target`` to the current one; None if there are no two."""
    paths = store.published_paths(target, 2)
    if len(paths) < 2:
        return None
    after, before = (store.spark.read.parquet(p) for p in paths)
    return snapshot_changes(before, after, key)
