"""Loading the input tables.

``Tables`` reads each table from a folder of Parquet files (``<root>/<name>.parquet``) or from the
session catalog, checks it against its declared schema and projects it to exactly the declared columns.
Only the columns a plan uses reach the Parquet reader: the projection and any filter pushed by Catalyst
show up as ``ReadSchema`` and ``PushedFilters`` in the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds it with another type."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and select the declared columns in order."""
    declared = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"column {f.name} is {actual[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def scan_table(spark: SparkSession, root: str | None, name: str) -> DataFrame:
    """One input table: ``<root>/<name>.parquet`` when ``root`` is given, else the catalog table ``name``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") if root else spark.table(name)
    return conform(df, name)


class Tables(Mapping[str, DataFrame]):
    """The input tables of one run, loaded lazily by name."""

    def __init__(self, spark: SparkSession, root: str | None = None, frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            self._frames[name] = conform(df, name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            if self.root is None and not self.spark.catalog.tableExists(name):
                raise KeyError(f"table {name} is not available")
            self._frames[name] = scan_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self):
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)
