"""How past refresh runs went, from the log of attempts and the freshness stamps that the hourly jobs append."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOG_COLUMNS = ("run_id", "tenant", "report", "logged_at", "refreshed_at", "status", "row_count", "error")


def refresh_log_history(log: DataFrame, stamps: DataFrame) -> DataFrame:
    """The last attempt at each report of each run, how many different attempts there were, and the run's stamp.

    A stamp says only when the run ended: failed and skipped reports can carry one too.
    """
    last = F.max(F.struct(*LOG_COLUMNS[3:]))  # by time, then by the other columns
    runs = log.select(*LOG_COLUMNS).distinct().groupBy("run_id", "tenant", "report").agg(
        last.alias("last"), F.count(F.lit(1)).alias("attempts")
    )
    labels = stamps.groupBy("run_id", F.col("target").alias("report")).agg(F.max("label").alias("freshness_stamp"))
    return runs.join(labels, ["run_id", "report"], "left").select(
        "run_id", "tenant", "report", "last.status", "last.row_count", "attempts", "last.refreshed_at", "freshness_stamp",
        "last.error",
    )


def stale_report_periods(history: DataFrame, published: str = "published", failed: str = "failed") -> DataFrame:
    """Unbroken series of runs of ``refresh_log_history`` in which a report was not published.

    Readers kept seeing the rows of ``snapshot_at``, the published run before, until ``stale_until``, the one after.
    ``stamped_runs`` called old data fresh.
    """
    runs = Window.partitionBy("tenant", "report").orderBy("refreshed_at", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fresh = F.col("status").eqNullSafe(published)
    # A published run and the stale ones behind it share a number; the period before the first has number 0.
    periods = history.withColumn("number", F.count_if(fresh).over(runs)).groupBy("tenant", "report", "number").agg(
        F.max(F.when(fresh, F.col("refreshed_at"))).alias("snapshot_at"),
        F.min(F.when(~fresh, F.struct("refreshed_at", "run_id"))).alias("first"),
        F.count_if(~fresh).alias("runs"), F.count_if(F.col("status") == failed).alias("failed_runs"),
        F.count_if(~fresh & F.col("freshness_stamp").isNotNull()).alias("stamped_runs"))
    until = F.lead("snapshot_at").over(Window.partitionBy("tenant", "report").orderBy("number"))
    return periods.withColumn("stale_until", until).where("runs > 0").select(
        "tenant", "report", F.col("first.run_id").alias("first_run_id"), F.col("first.refreshed_at").alias("stale_from"), "stale_until", "snapshot_at",
        "runs", "failed_runs", "stamped_runs")
