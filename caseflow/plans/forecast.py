"""How many studies will arrive, for staffing the reading desk ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.labels import ntz_literal
from caseflow.functions.rules import with_rules_columns


def study_arrival_forecast(studies: DataFrame, start: dt.date, days: int = 14, learn_days: int = 28) -> DataFrame:
    """Expected studies of each modality for every clock hour of the ``days`` from ``start`` on.

    An hour is expected to bring what the same hour of the day brought on average in the last ``learn_days``, days without
    studies included. Nothing created from ``start`` on is looked at. Modalities seen only earlier are expected to bring 0.
    """
    begin = dt.datetime.combine(start, dt.time())
    past = studies.where(F.col("created_at") < ntz_literal(begin))
    recent = F.col("created_at") >= ntz_literal(begin - dt.timedelta(days=learn_days))
    counts = with_rules_columns(past).groupBy("modality", F.hour("created_at").alias("hour")).agg(F.count_if(recent).alias("n"))
    by_hour = counts.groupBy("modality").agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("seen"))  # at most 24 entries
    hours = F.sequence(F.lit(0), F.lit(24 * days - 1))
    expected = F.coalesce(F.try_element_at("seen", F.col("ahead") % 24), F.lit(0)) / float(learn_days)
    return by_hour.select("modality", "seen", F.explode(hours).alias("ahead")).select(
        "modality", F.timestamp_add("HOUR", F.col("ahead"), ntz_literal(begin)).alias("hour_start"), expected.alias("expected_studies"))
