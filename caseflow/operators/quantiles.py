"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.keys import materialize


def exact_median(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """``group`` columns and ``median`` of the non-NULL values, the mean of the middle two if their number is even.

    No task holds a whole group: equal values are counted first, the counts are sorted over all tasks, and only the
    pieces that hold the middle ranks are looked at again.
    """
    key = F.struct(*group).alias("key")  # a struct, so that NULL groups join like others
    counts = df.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    pieces = materialize(counts.repartitionByRange("key", "value").withColumn("piece", F.spark_partition_id()))
    whole = Window.partitionBy("key")
    before = whole.orderBy("piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = (pieces.groupBy("key", "piece").agg(F.sum("n").alias("held"))
             .select("key", "piece", "held", F.sum("held").over(before).alias("upto"), F.sum("held").over(whole).alias("total"))
             .select("key", "piece", (F.col("upto") - F.col("held")).alias("skipped"), "upto",
                     F.expr("(total + 1) div 2").alias("low"), F.expr("total div 2 + 1").alias("high"))
             .where("skipped < high and upto >= low"))
    upto = F.col("skipped") + F.sum("n").over(Window.partitionBy("key", "piece").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = pieces.join(sizes, ["key", "piece"]).withColumn("last", upto).withColumn("first", F.col("last") - F.col("n") + 1)

    def at(rank: str):
        return F.max(F.when(F.col(rank).between(F.col("first"), F.col("last")), F.col("value")))

    return ranked.groupBy("key").agg(((at("low") + at("high")) / 2).alias("median")).select("key.*", "median")
