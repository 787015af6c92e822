"""Domain-neutral operators over event and version logs.

Logs hold many timestamped rows per parent key and are reduced to one row per key with ``groupBy().agg()``;
Spark splits every aggregate here into a map-side partial and a final phase, so a hot key is pre-combined
on each executor before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_list(cols: Column | Sequence[Column]) -> list[Column]:
    return [cols] if isinstance(cols, Column) else list(cols)


def latest_value(value: Column, order: Column | Sequence[Column], where: Column | None = None) -> Column:
    """Aggregate: the ``value`` of the row with the greatest ``order`` tuple.

    Rows whose value or any order column is NULL, or failing ``where``, are skipped, so a NULL never hides an
    older known value. Put a tie-breaking column last in ``order`` to make the choice deterministic.
    """
    cols = _as_list(order)
    keep = value.isNotNull()
    for c in cols:
        keep = keep & c.isNotNull()
    if where is not None:
        keep = keep & where
    return F.max_by(value, F.when(keep, F.struct(*cols)))


def first_time(ts: Column, where: Column | None = None) -> Column:
    """Aggregate: earliest ``ts``, optionally among rows meeting ``where``."""
    return F.min(ts if where is None else F.when(where, ts))


def last_time(ts: Column, where: Column | None = None) -> Column:
    """Aggregate: latest ``ts``, optionally among rows meeting ``where``."""
    return F.max(ts if where is None else F.when(where, ts))


def status_milestones(statuses: DataFrame, assigned: str = "ASSIGNED", completed: str = "COMPLETED") -> DataFrame:
    """Per study: first event of any status, first assignment, last completion and the event count.

    One pass over the log computes all four, where reading the log once per milestone would scan it thrice.
    Status values are compared exactly.
    """
    status, ts = F.col("status"), F.col("created_at")
    return (
        statuses.where(F.col("study_fk").isNotNull())
        .groupBy(F.col("study_fk").alias("study_id"))
        .agg(
            first_time(ts).alias("first_event_at"),
            first_time(ts, status == F.lit(assigned)).alias("first_assigned_at"),
            last_time(ts, status == F.lit(completed)).alias("last_completed_at"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def status_summary(
    statuses: DataFrame,
    terminal: Sequence[str],
    assigned: str = "ASSIGNED",
    completed: str = "COMPLETED",
    reported: str = "REPORTED",
) -> DataFrame:
    """Every per-study fact the reports read from the status log, from one pass over it.

    Milestones, the number of terminal rows (zero means open) and the user on the latest exactly-'REPORTED'
    row (ties: greater user id; NULL users skipped). Four reports reading the log separately would scan the
    largest table four times; this summary is computed once per cohort.
    """
    status, ts, user = F.col("status"), F.col("created_at"), F.col("by_user_fk")
    return (
        statuses.where(F.col("study_fk").isNotNull())
        .groupBy(F.col("study_fk").alias("study_id"))
        .agg(
            first_time(ts).alias("first_event_at"),
            first_time(ts, status == F.lit(assigned)).alias("first_assigned_at"),
            last_time(ts, status == F.lit(completed)).alias("last_completed_at"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(status.isin(list(terminal))).alias("terminal_rows"),
            latest_value(user, [ts, user], where=status == F.lit(reported)).alias("latest_reporter_fk"),
        )
    )


def open_parents(parents: DataFrame, parent_key: str, log: DataFrame, log_key: str, terminal: Sequence[str]) -> DataFrame:
    """Parents with no log row in a terminal status, ever, and the time of their first row as ``first_event_at``.

    One pass over the log gives both facts. NULL keys in the log close nothing, and a parent without log rows is open.
    """
    facts = log.where(F.col(log_key).isNotNull()).groupBy(F.col(log_key).alias("_log_key")).agg(
        first_time(F.col("created_at")).alias("first_event_at"),
        F.count_if(F.col("status").isin(list(terminal))).alias("_terminal_rows"),
    )
    joined = parents.join(facts, parents[parent_key] == facts["_log_key"], "left")
    return joined.where(F.coalesce("_terminal_rows", F.lit(0)) == 0).drop("_log_key", "_terminal_rows")
