"""Status-log views beyond the reports: open, reopened and assignment delay, over all history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.functions.rules import with_rules_columns
from caseflow.operators.keys import gathered_by
from caseflow.operators.logs import open_parents, status_milestones


def open_studies(studies: DataFrame, statuses: DataFrame, terminal=C.TERMINAL_STATUSES) -> DataFrame:
    """Studies with no terminal status row, ever, with their first status time (NULL without rows)."""
    s = studies.select(F.col("id").alias("study_id"), F.col("client_fk").alias("client_id"), "created_at")
    return open_parents(s, "study_id", statuses, "study_fk", terminal).select(
        "study_id", "client_id", "created_at", "first_event_at"
    )


def reopened_studies(statuses: DataFrame, terminal=C.TERMINAL_STATUSES) -> DataFrame:
    """Studies with an 'ASSIGNED' row strictly after their first terminal row.

    Two aggregations on the study key with a join between them; both sides are hash-partitioned on the key,
    so the join adds no shuffle of its own.
    """
    log = statuses.where(F.col("study_fk").isNotNull())
    status, ts = F.col("status"), F.col("created_at")
    first_terminal = (
        log.where(status.isin(list(terminal)))
        .groupBy(F.col("study_fk").alias("study_id"))
        .agg(
            F.min(ts).alias("first_terminal_at"),
            F.min_by(status, F.struct(ts, status)).alias("first_terminal_status"),
        )
    )
    assigned = log.where(status == F.lit(C.ASSIGNED)).select(F.col("study_fk").alias("_sid"), ts.alias("_at"))
    return (
        first_terminal.join(assigned, first_terminal["study_id"] == assigned["_sid"], "inner")
        .where(F.col("_at") > F.col("first_terminal_at"))
        .groupBy("study_id", "first_terminal_at", "first_terminal_status")
        .agg(F.min("_at").alias("reopened_at"))
        .select("study_id", "first_terminal_at", "first_terminal_status", "reopened_at")
    )


def minutes_between(start, end):
    """Minutes from ``start`` to ``end`` at microsecond precision."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def time_to_first_assignment(studies: DataFrame, statuses: DataFrame) -> DataFrame:
    ms = status_milestones(statuses.where(F.col("status") == F.lit(C.ASSIGNED))).where(
        F.col("first_assigned_at").isNotNull()
    )
    s = studies.select(F.col("id").alias("study_id"), F.col("client_fk").alias("client_id"), "created_at")
    m = ms.select(F.col("study_id").alias("_sid"), "first_assigned_at")
    return s.join(m, s["study_id"] == m["_sid"], "inner").select(
        "study_id", "client_id", "created_at", "first_assigned_at",
        minutes_between(F.col("created_at"), F.col("first_assigned_at")).alias("minutes_to_assign"),
    )


def hourly_open_backlog(studies: DataFrame, branches: DataFrame, statuses: DataFrame, terminal=C.TERMINAL_STATUSES) -> DataFrame:
    """Per branch and clock hour: studies that arrived, that closed, and that were open at the hour's end.

    A study closes for good at its first terminal row, or on arrival if that row is older. Only hours in which something
    happened have a row. Events are summed per hour first, so the running total goes over hours, not studies.
    """
    closed = (statuses.where(F.col("study_fk").isNotNull() & F.col("status").isin(list(terminal)))
              .groupBy("study_fk").agg(F.min("created_at").alias("first_terminal_at")))
    known = studies.select("id", F.col("client_fk").alias("client_id"), "created_at").join(closed, F.col("id") == F.col("study_fk"), "left")
    closed_at = F.when(F.col("first_terminal_at").isNotNull(), F.greatest("created_at", "first_terminal_at"))
    events = F.array(F.struct(F.col("created_at").alias("at"), F.lit(1).alias("arrived"), F.lit(0).alias("closed")),
                     F.struct(closed_at.alias("at"), F.lit(0).alias("arrived"), F.lit(1).alias("closed")))
    hours = (known.select("client_id", F.inline(events)).where(F.col("at").isNotNull())
             .groupBy("client_id", F.date_trunc("hour", "at").cast("timestamp_ntz").alias("hour_start"))
             .agg(F.sum("arrived").alias("arrived"), F.sum("closed").alias("closed")))
    so_far = Window.partitionBy("client_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = branches.select(F.col("id").alias("branch_id"), "client_name")
    return (hours.withColumn("open_at_end", F.sum(F.col("arrived") - F.col("closed")).over(so_far))
            .join(names, F.col("client_id") == F.col("branch_id"), "left")
            .select("client_id", "client_name", "hour_start", "arrived", "closed", "open_at_end"))


def status_dwell_times(statuses: DataFrame, studies: DataFrame) -> DataFrame:
    """Per modality and status: how many events there were, and how long they lasted until the study's next event.

    Repeated log rows count once. A study's last event has no end. Times are summed per study and status before
    modalities are joined, so the log is shuffled once.
    """
    events = statuses.where(F.col("study_fk").isNotNull()).select("study_fk", "status", "created_at")
    events = gathered_by(events, "study_fk", statuses.count()).distinct()
    following = F.lead("created_at").over(Window.partitionBy("study_fk").orderBy("created_at", "status"))
    lasted = events.withColumn("lasted", F.timestamp_diff("MICROSECOND", F.col("created_at"), following))
    per_study = lasted.groupBy("study_fk", "status").agg(
        F.count(F.lit(1)).alias("events"), F.count("lasted").alias("ended"), F.sum("lasted").alias("total"), F.max("lasted").alias("longest"))
    modality = with_rules_columns(studies.select("id", "modalities", "rules")).select("id", "modality")
    minute = F.lit(60_000_000.0)
    return per_study.join(modality, F.col("study_fk") == F.col("id"), "left").groupBy("modality", "status").agg(
        F.sum("events").alias("events"), F.sum("ended").alias("ended_events"), (F.sum("total") / minute).alias("total_minutes"),
        (F.sum("total") / F.when(F.sum("ended") > 0, F.sum("ended")) / minute).alias("avg_minutes"), (F.max("longest") / minute).alias("max_minutes"))
