"""Reading the ``rules`` JSON text of a study.

The text is read twice, on purpose, the way the source warehouse reads it:

* the procedure name and the ``mod_study`` code come from a lenient text scan that also works on broken or
  double-encoded JSON;
* the procedure count comes from a real JSON parser, so invalid text counts 0.

On double-encoded input the name therefore survives while the count is 0. Every step is a built-in Spark
expression, evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.config import SPECIAL_XRAY_CODE

# A token is a maximal run of ASCII letters, ASCII digits and non-ASCII characters.
TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The raw value after the first '"list":' (optional white space): a quoted string, or a bracketed array nested
# at most three deep whose quoted strings may hold brackets. Possessive quantifiers keep the scan linear.
_ATOM = r'"[^"]*+"|[^\[\]"]++'
_L1 = r"\[(?:" + _ATOM + r")*+\]"
_L2 = r"\[(?:" + _ATOM + "|" + _L1 + r")*+\]"
_L3 = r"\[(?:" + _ATOM + "|" + _L2 + r")*+\]"
LIST_PATTERN = r'"list":\s*(' + _L3 + r'|"[^"]*+")'

# The integer right after the first '"mod_study":' and an optional double quote.
CODE_PATTERN = r'"mod_study":"?([-+]?[0-9]*)'


def clean_rules(rules: Column) -> Column:
    """Rules text with every backslash removed; NULL reads as ''."""
    return F.coalesce(F.replace(rules, F.lit("\\"), F.lit("")), F.lit(""))


def study_name(clean: Column) -> Column:
    """Tokens of the raw ``list`` value joined by one space; '' when there is none."""
    raw = F.regexp_extract(clean, LIST_PATTERN, 1)
    return F.array_join(F.regexp_extract_all(raw, F.lit(TOKEN_PATTERN), 0), " ")


_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_value(text: Column, schema: str) -> Column:
    """The value of a text that is one JSON value and nothing else, read as the type ``schema``; NULL otherwise.

    Parts of another type than the schema's are NULL. A key may be repeated; its last value counts. The text is read
    inside an array and an object, where anything behind the value is an error or a second element.
    """
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _JSON_OPTIONS)) == 1
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v {schema}", _JSON_OPTIONS)
    return F.when(alone, field["v"])


def study_count(clean: Column) -> Column:
    """Element count of the top-level ``list`` array of valid JSON; 0 otherwise."""
    items = json_value(clean, "struct<list:array<string>>")["list"]
    return F.when(items.isNull(), F.lit(0)).otherwise(F.size(items)).cast("long")


def mod_study_code(clean: Column) -> Column:
    """The ``mod_study`` integer read by the text scan; 0 when absent or no digit follows."""
    digits = F.regexp_extract(clean, CODE_PATTERN, 1)
    return F.coalesce(digits.try_cast("long"), F.lit(0).cast("long"))


def display_modality(modalities: Column, code: Column, special_code: int = SPECIAL_XRAY_CODE) -> Column:
    """'XRAY Special' for an X-ray with the special code, else the modality unchanged."""
    return F.when((modalities == F.lit("XRAY")) & (code == F.lit(special_code)), F.lit("XRAY Special")).otherwise(
        modalities
    )


def with_rules_columns(studies, rules_col: str = "rules", modalities_col: str = "modalities"):
    """Add ``study_name``, ``study_count``, ``mod_study_code`` and ``modality`` to a studies frame."""
    return (
        studies.withColumn("_clean_rules", clean_rules(F.col(rules_col)))
        .withColumns(
            {
                "study_name": study_name(F.col("_clean_rules")),
                "study_count": study_count(F.col("_clean_rules")),
                "mod_study_code": mod_study_code(F.col("_clean_rules")),
            }
        )
        .withColumn("modality", display_modality(F.col(modalities_col), F.col("mod_study_code")))
        .drop("_clean_rules")
    )
