"""Source tables that keep UTC instants, landed with the wall-clock times that the reports work on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.sources.schemas import SCHEMAS
from caseflow.sources.tables import Tables, conform


def _local(name: str, dtype: T.DataType, timezone: str) -> Column:
    utc = F.col(name)
    if isinstance(dtype, T.TimestampType):  # an instant: its UTC wall clock, whatever the session's zone
        utc = F.timestamp_add("MICROSECOND", F.unix_micros(name), F.lit("1970-01-01").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc).alias(name)


def to_local_time(df: DataFrame, timezone: str) -> DataFrame:
    """``df`` with every timestamp, taken as a UTC instant, turned into the wall-clock time of ``timezone`` then.

    The zone's rules for each date apply, and neither the session's nor the machine's zone matters. NULLs, other columns
    and repeated rows stay.
    """
    times = (T.TimestampType, T.TimestampNTZType)
    return df.select(*[_local(f.name, f.dataType, timezone) if isinstance(f.dataType, times) else F.col(f.name) for f in df.schema])


def land_local_tables(frames: dict[str, DataFrame], timezone: str, out_root: str) -> Tables:
    """Writes each table with local times to ``<out_root>/<name>.parquet``; returns the landed tables, ready for reports."""
    if unknown := sorted(set(frames) - set(SCHEMAS)):
        raise ValueError(f"unknown tables: {', '.join(unknown)}")
    if not frames:
        raise ValueError("no tables to land")
    for name, df in frames.items():
        conform(to_local_time(df, timezone), name).write.mode("errorifexists").parquet(f"{out_root.rstrip('/')}/{name}.parquet")
    return Tables(next(iter(frames.values())).sparkSession, out_root)
