"""Extracting the source tables from an operational warehouse into the cluster's own storage.

Each table is read through a Spark data source - JDBC for a relational warehouse, or any file format for a
replica - checked against its declared schema, and written as Parquet under a new run folder. JDBC reads are
split into ``num_partitions`` range queries on a numeric key, so no single connection pulls a whole table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.sources.schemas import SCHEMAS, TABLE_NAMES
from caseflow.sources.tables import conform

# The numeric column each table's JDBC read is split on.
SPLIT_COLUMNS = {
    "studies": "id", "branches": "id", "study_statuses": "study_fk", "reports": "id", "tat_metrics": "study_id",
    "ai_model_responses": "report_fk", "report_qcs": "report_fk", "ancillaries": "id", "ai_study_logs": "study_fk",
    "ai_skip_reasons": "id", "mod_studies": "id",
}


@dataclass(frozen=True)
class SourceSpec:
    """How to read the warehouse: a Spark data source format, its options, and per-table names."""

    fmt: str
    options: dict = field(default_factory=dict)
    table_names: dict = field(default_factory=dict)
    num_partitions: int = 64
    path_template: str | None = None


def _jdbc_bounds(spark: SparkSession, spec: SourceSpec, table: str, column: str) -> tuple[int, int] | None:
    bounds = (
        spark.read.format("jdbc").options(**spec.options)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .load().first()
    )
    if bounds is None or bounds[0] is None:
        return None
    return int(bounds[0]), int(bounds[1])


def read_source(spark: SparkSession, spec: SourceSpec, name: str) -> DataFrame:
    """One table from the warehouse, conformed to its declared schema."""
    table = spec.table_names.get(name, name)
    if spec.fmt == "jdbc":
        reader = spark.read.format("jdbc").options(**spec.options).option("dbtable", table)
        bounds = _jdbc_bounds(spark, spec, table, SPLIT_COLUMNS[name])
        if bounds is not None and bounds[1] > bounds[0]:
            reader = (
                reader.option("partitionColumn", SPLIT_COLUMNS[name])
                .option("lowerBound", bounds[0]).option("upperBound", bounds[1] + 1)
                .option("numPartitions", spec.num_partitions)
            )
        df = reader.load()
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
    else:
        path = (spec.path_template or "{name}").format(name=table)
        df = spark.read.format(spec.fmt).options(**spec.options).load(path)
    return conform(df, name)


EXTRACT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("path", T.StringType())]
)


def extract_tables(spark: SparkSession, spec: SourceSpec, out_root: str, names=TABLE_NAMES) -> DataFrame:
    """Copy every table to ``<out_root>/<name>.parquet``; returns (table_name, path) of each copy."""
    out = []
    for name in names:
        path = f"{out_root.rstrip('/')}/{name}.parquet"
        read_source(spark, spec, name).write.mode("errorifexists").parquet(path)
        out.append((name, path))
    return spark.createDataFrame(out, EXTRACT_SCHEMA)
