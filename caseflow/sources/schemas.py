"""Declared schemas of the eleven input tables.

Timestamps are wall-clock ``TIMESTAMP_NTZ``. Every column is nullable; the loader checks that each declared
column exists with this type and fails otherwise.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "studies": _schema(
        ("id", _L), ("client_fk", _L), ("created_at", _TS), ("order_id", _S), ("patient_id", _S),
        ("patient_age", _S), ("modalities", _S), ("rules", _S),
    ),
    "branches": _schema(("id", _L), ("client_name", _S)),
    "study_statuses": _schema(("study_fk", _L), ("status", _S), ("created_at", _TS), ("by_user_fk", _L)),
    "reports": _schema(("id", _L), ("study_fk", _L), ("rad_fk", _L), ("created_at", _TS)),
    "tat_metrics": _schema(
        ("study_id", _L), ("created_datetime", _TS), ("completed_datetime", _TS), ("tat_min", _D),
    ),
    "ai_model_responses": _schema(("report_fk", _L), ("findings", _S), ("created_at", _TS)),
    "report_qcs": _schema(("report_fk", _L), ("status", _S), ("name", _S), ("created_at", _TS)),
    "ancillaries": _schema(("id", _L), ("first_name", _S), ("last_name", _S)),
    "ai_study_logs": _schema(("study_fk", _L), ("reason_fk", _L), ("created_at", _TS)),
    "ai_skip_reasons": _schema(("id", _L), ("reason", _S)),
    "mod_studies": _schema(("id", _L)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# The key each child table uses to point at its parent, for integrity checks.
CHILD_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("study_statuses", "study_fk", "studies", "id"),
    ("reports", "study_fk", "studies", "id"),
    ("tat_metrics", "study_id", "studies", "id"),
    ("ai_study_logs", "study_fk", "studies", "id"),
    ("report_qcs", "report_fk", "reports", "id"),
    ("ai_model_responses", "report_fk", "reports", "id"),
)


def ddl_type(dtype: T.DataType) -> str:
    """Upper-case SQL name of a declared type, as profiles show it."""
    return {
        T.LongType(): "BIGINT",
        T.StringType(): "STRING",
        T.DoubleType(): "DOUBLE",
        T.TimestampNTZType(): "TIMESTAMP_NTZ",
    }.get(dtype, dtype.simpleString().upper())
