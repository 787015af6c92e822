"""Checks on the input tables: column profiles and referential integrity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.keys import materialize, partitions_for
from caseflow.sources.schemas import CHILD_KEYS, SCHEMAS, ddl_type
from caseflow.sources.tables import Tables


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, distinct non-NULL values and the table's exact repeat rows.

    The table is read once: complete rows are grouped first, and all counts are taken from those groups.
    """
    fields = SCHEMAS[name].fields
    n = F.col("_n")
    aggs = [F.coalesce(F.sum(n), F.lit(0)).alias("rows"), F.count(n).alias("distinct_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.coalesce(F.sum(F.when(F.col(f.name).isNull(), n)), F.lit(0)).alias(f"n{i}"))
        aggs.append(F.count_distinct(F.col(f.name)).alias(f"d{i}"))
    counts = df.groupBy(*[f.name for f in fields]).agg(F.count(F.lit(1)).alias("_n")).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(ddl_type(f.dataType)).alias("data_type"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"d{i}").alias("distinct_values"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(
        F.lit(name).alias("table_name"), "rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.inline(entries),
    ).select("table_name", "column_name", "data_type", "rows", "nulls", "distinct_values", "repeated_rows")


def source_table_profile(tables: Tables) -> DataFrame:
    """Profiles of all tables. Each row is grouped once for every column, so partitions follow the number of values."""
    values = max(tables[n].count() * len(SCHEMAS[n]) for n in SCHEMAS)
    with partitions_for(tables.spark, values):
        return materialize(reduce(DataFrame.unionByName, [profile_table(n, tables[n]) for n in SCHEMAS]))


def orphan_rows(tables: Tables, child: str, key: str, parent: str, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL key matches no parent row (a left anti join)."""
    c = tables[child]
    p = tables[parent].select(F.col(parent_key).alias("_pk"))
    return c.where(F.col(key).isNotNull()).join(p, c[key] == p["_pk"], "left_anti")


def orphan_log_rows(tables: Tables, orphans: dict[str, DataFrame]) -> DataFrame:
    """Per child table: rows, rows with a NULL parent key, rows pointing to no parent, which ``orphans`` holds by child."""
    parts = []
    for child, key, _, _ in CHILD_KEYS:
        label = f"{child}.{key}"
        counts = tables[child].agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("null_key_rows")
        ).withColumn("_c", F.lit(label))
        lost = orphans[label].agg(
            F.count(F.lit(1)).alias("orphan_rows")
        ).withColumn("_c2", F.lit(label))
        parts.append(
            counts.join(lost, counts["_c"] == lost["_c2"], "inner").select(
                F.col("_c").alias("child"), "rows", "null_key_rows", "orphan_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)
