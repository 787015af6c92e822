"""Side tables for rows that fail validation, for later inspection and repair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.keys import partitions_for
from caseflow.plans.turnaround import tat_metric_consistency
from caseflow.plans.validation import orphan_rows
from caseflow.sinks.snapshots import new_run_id
from caseflow.sources.schemas import CHILD_KEYS, SCHEMAS
from caseflow.sources.tables import Tables

ORPHAN = "orphan"
BAD_ROW_SCHEMA = "source string, issue string, parent_key long, row_time timestamp_ntz, record string, run_id string"
_JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def quarantine(df: DataFrame, root: str, source: str, run_id: str | None = None) -> str:
    """Write the flagged rows of ``source`` to ``<root>/quarantine/<source>/<run_id>``; returns the path."""
    path = f"{root.rstrip('/')}/quarantine/{source}/{run_id or new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def _bad(rows: DataFrame, child: str, key: str, issue) -> DataFrame:
    """Rows of any table in the common form: where they come from, what is wrong, and the whole row as JSON."""
    columns = SCHEMAS[child].names
    time = "created_datetime" if "created_datetime" in columns else "created_at"
    return rows.select(F.lit(f"{child}.{key}").alias("source"), issue.alias("issue"), F.col(key).alias("parent_key"),
                       F.col(time).alias("row_time"), F.to_json(F.struct(*columns), _JSON_TIMES).alias("record"))


def bad_rows(tables: Tables) -> DataFrame:
    """Every row that points to no parent, and every turnaround row at odds with its own times; once for each check."""
    found = [_bad(tat_metric_consistency(tables["tat_metrics"]), "tat_metrics", "study_id", F.col("issue"))]
    for child, key, parent, parent_key in CHILD_KEYS:
        found.append(_bad(orphan_rows(tables, child, key, parent, parent_key), child, key, F.lit(ORPHAN)))
    return reduce(DataFrame.unionByName, found)


def quarantine_bad_rows(tables: Tables, root: str, run_id: str | None = None) -> str:
    """Adds the bad rows of a run to the table at ``<root>/quarantine/bad_rows``; returns the run's id.

    Each run writes a partition of its own, so runs neither replace nor disturb each other.
    """
    run_id = run_id or new_run_id()
    rows = max(tables[name].count() for child, _, parent, _ in CHILD_KEYS for name in (child, parent))
    with partitions_for(tables.spark, rows):
        bad_rows(tables).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/quarantine/bad_rows/run_id={run_id}")
    return run_id


def read_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """The bad rows of all runs so far."""
    return spark.read.schema(BAD_ROW_SCHEMA).parquet(f"{root.rstrip('/')}/quarantine/bad_rows")
