"""Column profiles of small tables with NULLs and repeated rows."""

from caseflow.plans.validation import profile_table
from caseflow.sources.schemas import SCHEMAS


def profile(spark, name, rows):
    found = profile_table(name, spark.createDataFrame(rows, SCHEMAS[name])).collect()
    return {r.column_name: (r.rows, r.nulls, r.distinct_values, r.repeated_rows) for r in found}


def test_repeated_rows_count_in_every_column(spark):
    rows = [(1, "slow"), (1, "slow"), (1, "slow"), (2, None), (2, None), (3, "slow"), (4, "")]
    assert profile(spark, "ai_skip_reasons", rows) == {"id": (7, 0, 4, 3), "reason": (7, 2, 2, 3)}


def test_empty_table(spark):
    assert profile(spark, "ai_skip_reasons", []) == {"id": (0, 0, 0, 0), "reason": (0, 0, 0, 0)}
