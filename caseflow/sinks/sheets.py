"""The reports as delimited text for spreadsheet users.

Each report becomes a folder of comma-separated UTF-8 files in report order, every one with a header and small enough for
a worksheet; a report of ordinary size is a single file. A new export goes to a folder of its own and replaces the old one
only once it is complete, so nobody opens half a report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.config import ReportConfig
from caseflow.plans.cohort import Cohort, resolve_as_of
from caseflow.plans.reports import REPORTS
from caseflow.sinks.snapshots import FAILED, PUBLISHED, SKIPPED_EMPTY, PublishOutcome, SnapshotStore, new_run_id
from caseflow.sources.tables import Tables

WRITTEN = "written"
ROWS_A_FILE = 1_000_000
EXPORT_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("status", T.StringType()), T.StructField("row_count", T.LongType())])


def sheet_target(report: str) -> str:
    """Name under which the publish log keeps the exports of a report."""
    return f"{report}.csv"


def write_sheet(df: DataFrame, path: str) -> int:
    """Writes ``df`` in its row order as delimited text; returns the number of rows.

    All fields are quoted, so commas, quotes, line breaks and outer spaces survive; NULL and empty text both become an
    empty field. Times read ``yyyy-MM-dd HH:mm:ss`` and their fraction, if any.
    """
    seen = Observation("sheet")
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]).observe(seen, F.count(F.lit(1)).alias("rows"))
    (text.write.mode("errorifexists").option("header", True).option("quoteAll", True).option("escape", '"').option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("maxRecordsPerFile", ROWS_A_FILE).csv(path))
    return int(seen.get["rows"])


def export_report_sheets(tables: Tables, cfg: ReportConfig, store: SnapshotStore, reports: dict | None = None,
                         now: dt.datetime | None = None) -> DataFrame:
    """Exports the four reports and returns ``report, status, row_count`` for each.

    An empty or failed report leaves its previous export in place, and the others still run. ``current_sheet`` finds the
    folder to hand out.
    """
    at = (now or cfg.local_time()).replace(microsecond=0)
    run_id, outcomes, cohort, error = new_run_id(at), [], None, None
    try:
        cohort = Cohort.build(tables, cfg, resolve_as_of(tables, cfg, at))
    except Exception as exc:  # without a cohort, every report fails for the same reason
        error = exc
    for name, build in (reports or REPORTS).items():
        path = store.snapshot_path(sheet_target(name), run_id)
        try:
            if cohort is None:
                raise RuntimeError(f"no cohort: {error}") from error
            rows = write_sheet(build(cohort), path)
            status = PUBLISHED if rows else SKIPPED_EMPTY
            store.record(PublishOutcome(sheet_target(name), run_id, status, rows, at, path if rows else None))
            outcomes.append((name, WRITTEN if rows else SKIPPED_EMPTY, rows))
        except Exception as exc:
            store.try_record(PublishOutcome(sheet_target(name), run_id, FAILED, None, at, None, str(exc)))
            outcomes.append((name, FAILED, None))
    return store.spark.createDataFrame(outcomes, EXPORT_SCHEMA)


def current_sheet(store: SnapshotStore, report: str) -> str | None:
    """Folder of the newest complete export of a report, or None."""
    return store.current_path(sheet_target(report))
