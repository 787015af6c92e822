"""Row-level labels of the reports: eligibility, SLA breach, shift, age group, organ, hour bucket, link and
AI classification. Each is a plain ``Column`` expression built from configuration.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.functions.rules import json_value


def spine_test(name: Column) -> Column:
    return name.contains(C.SPINE_MARKER) | name.ilike("%" + C.SPINE_MARKER_ANY_CASE + "%")


def strict_eligibility(name: Column, count: Column, procedures: Sequence[str] = C.AUTOMATABLE_PROCEDURES) -> Column:
    """Single procedure whose name equals an automatable procedure, or passes the spine test."""
    eligible = name.isin(list(procedures)) | spine_test(name)
    return (
        F.when(count >= 2, F.lit(C.NOT_ELIGIBLE))
        .when(eligible, F.lit(C.ELIGIBLE))
        .otherwise(F.lit(C.NOT_ELIGIBLE))
    )


def loose_eligibility(name: Column, procedures: Sequence[str] = C.AUTOMATABLE_PROCEDURES) -> Column:
    """Name contains an automatable procedure, or passes the spine test; the procedure count is ignored."""
    eligible = spine_test(name)
    for p in procedures:
        eligible = eligible | name.contains(p)
    return F.when(eligible, F.lit(C.ELIGIBLE)).otherwise(F.lit(C.NOT_ELIGIBLE))


def automation_label(user: Column, automation_ids: Iterable[int]) -> Column:
    """'BIONIC' when the user is an automation account, else 'NON-BIONIC' (NULL included)."""
    ids = [int(i) for i in automation_ids]
    return F.when(user.isin(ids), F.lit(C.ELIGIBLE)).otherwise(F.lit(C.NOT_ELIGIBLE))


def _rule_matches(test: str, text: str, modality: Column) -> Column:
    return modality == F.lit(text) if test == "equals" else modality.contains(text)


def sla_breach(modality: Column, minutes: Column, rules=C.SLA_RULES, mode: str = "lowest_match") -> Column:
    """1 when the turnaround exceeds the limit of the modality, else 0 (NULLs give 0).

    ``lowest_match``: any matching rule whose limit is exceeded flags a breach, so the lowest matching limit
    wins and special X-rays breach above 60 minutes. ``first_match``: only the first matching rule's limit
    counts.
    """
    if mode == "lowest_match":
        out = None
        for test, text, limit in rules:
            cond = _rule_matches(test, text, modality) & (minutes > F.lit(limit))
            out = F.when(cond, F.lit(1)) if out is None else out.when(cond, F.lit(1))
        return out.otherwise(F.lit(0))
    if mode == "first_match":
        limit_col = None
        for test, text, limit in rules:
            cond = _rule_matches(test, text, modality)
            limit_col = F.when(cond, F.lit(limit)) if limit_col is None else limit_col.when(cond, F.lit(limit))
        return F.when(minutes > limit_col, F.lit(1)).otherwise(F.lit(0))
    raise ValueError(f"unknown sla_mode {mode!r}")


def shift(hour: Column) -> Column:
    return F.when((hour >= 8) & (hour < 20), F.lit(C.DAY_SHIFT)).otherwise(F.lit(C.NIGHT_SHIFT))


def age_digits_value(age: Column) -> Column:
    """All ASCII digits of the age text read as a 32-bit integer; 0 when empty or out of range."""
    digits = F.regexp_replace(age, "[^0-9]", "")
    return F.when(age.isNotNull(), F.coalesce(digits.try_cast("int"), F.lit(0)))


def age_group(age: Column) -> Column:
    """'Pediatric' below 15, else 'Elder'; a NULL age is 'Elder'. Units are ignored."""
    return F.when(age_digits_value(age) < C.PEDIATRIC_BELOW_AGE, F.lit(C.PEDIATRIC)).otherwise(F.lit(C.ELDER))


def organ(name: Column) -> Column:
    """The part of the name after its last space."""
    return F.substring_index(name, " ", -1)


def hour_bucket(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:00:00")


def study_link(study_id: Column, prefix: str) -> Column:
    return F.concat(F.lit(prefix), study_id.cast("string"))


def classification(findings: Column) -> Column:
    """``findings.case_type.classification`` when it is a non-empty JSON string, else 'No Classification Found'."""
    schema = "struct<findings:struct<case_type:struct<classification:variant>>>"
    leaf = json_value(findings, schema)["findings"]["case_type"]["classification"]
    text = F.when(F.schema_of_variant(leaf) == F.lit("STRING"), F.variant_get(leaf, "$", "string"))
    return F.when(text.isNotNull() & (text != F.lit("")), text).otherwise(F.lit(C.NO_CLASSIFICATION))


def ntz_literal(value) -> Column:
    """A wall-clock ``TIMESTAMP_NTZ`` literal, independent of the session and process time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)
