"""Parse any number of semicolon-delimited logs written by selection runs.

A log's ``varimp`` field is a column-oriented table serialized as a Python literal:
``{'variable': {0: 'a', 1: 'b.x'}, 'relative_importance': {0: 9.5, 1: 2.0}, ...}``. It is parsed with regular
expressions and never evaluated, so a field that contains code is simply treated as malformed.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thresher.functions.values import evaluate_once, parse_text
from thresher.functions.variables import feature_of, extract_level
from thresher.operators.cells import ensure_parallelism
from thresher.sources.delimited import FileHeaders

# Possessive quantifiers make a truncated line of any length fail in linear time and without deep recursion.
_STRING_PATTERN = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_VALUE_PATTERN = (
    rf"(?:-?+[0-9.]++(?:[eE][-+]?+[0-9]++)?+|{_STRING_PATTERN}|-?inf|nan|None)"
)
_SEPARATOR_PATTERN = r" *+(?:, *+|(?=\}))"
_ENTRIES_PATTERN = rf"(?:[0-9]{{1,9}}+ *+: *+{_VALUE_PATTERN}{_SEPARATOR_PATTERN})*+"
_COLUMN_PATTERN = (
    rf"{_STRING_PATTERN} *+: *+\{{ *+{_ENTRIES_PATTERN}\}}{_SEPARATOR_PATTERN}"
)
_TABLE_PATTERN = rf"\A\{{ *+(?:{_COLUMN_PATTERN})*+\}}\z"
_ENTRY_PATTERN = rf"([0-9]++) *+: *+({_VALUE_PATTERN})"


class ArchivedLogs(NamedTuple):
    importances: DataFrame
    quarantine: DataFrame


def parse_logs(lines: DataFrame) -> ArchivedLogs:
    """Parse valid log lines into ranked importance rows, and quarantine malformed lines with a reason.

    A model with no importances produces one row with rank 0, so its metrics are preserved.
    """
    headers = FileHeaders(lines, ["auc_train", "auc_valid", "varimp"], delimiter=";")
    varimp = F.col("varimp")
    is_well_formed = (varimp == "{}") | (
        varimp.rlike(_TABLE_PATTERN) & varimp.rlike(_build_column_pattern("variable"))
    )
    reason = F.when(F.col("surplus_fields") != 0, "ragged").when(
        ~F.coalesce(is_well_formed, F.lit(False)), "bad_varimp"
    )
    models = headers.with_fields(
        headers.body_lines(ensure_parallelism(lines))
    ).withColumn("varimp", headers.field("varimp"))
    models = models.withColumn("reason", evaluate_once(reason))
    quarantine = models.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "line_text", "reason"
    )

    parsed_models = models.select(
        "file_name",
        "line_no",
        headers.field("auc_train", "double").alias("auc_train"),
        headers.field("auc_valid", "double").alias("auc_valid"),
        F.when(F.col("reason").isNull(), varimp).alias("varimp"),
    )
    return ArchivedLogs(_explode_importances(parsed_models), quarantine)


def _explode_importances(models: DataFrame) -> DataFrame:
    extracted = models.withColumns(
        {
            "names": F.regexp_extract("varimp", _build_column_pattern("variable"), 1),
            "gains": F.regexp_extract(
                "varimp", _build_column_pattern("relative_importance"), 1
            ),
        }
    ).withColumns(
        {
            "name_indexes": F.regexp_extract_all(
                "names", F.lit(_ENTRY_PATTERN), 1
            ).cast("array<int>"),
            "gain_indexes": F.regexp_extract_all(
                "gains", F.lit(_ENTRY_PATTERN), 1
            ).cast("array<int>"),
            "names": F.regexp_extract_all("names", F.lit(_ENTRY_PATTERN), 2),
            "gains": F.regexp_extract_all("gains", F.lit(_ENTRY_PATTERN), 2),
        }
    )
    indexes = F.when(F.col("varimp") == "{}", F.array(F.lit(-1))).otherwise(
        F.col("name_indexes")
    )
    gain_position_sql = "IF(get(gain_indexes, place) = index, place, int(array_position(gain_indexes, index)) - 1)"
    entries = extracted.select(
        "*", F.posexplode(indexes).alias("place", "index")
    ).withColumns(
        {
            "variable": _parse_string_literal(F.get("names", F.col("place"))),
            "gain": F.expr(f"get(gains, {gain_position_sql})"),
        }
    )
    return entries.select(
        "file_name",
        "line_no",
        (F.col("index") + 1).alias("rank"),
        "variable",
        feature_of(F.col("variable")).alias("feature"),
        extract_level(F.col("variable")).alias("level"),
        parse_text("gain", "double").alias("importance"),
        "auc_train",
        "auc_valid",
    )


def _build_column_pattern(name: str) -> str:
    """Build a regex that captures the entries of one column of the ``varimp`` table."""
    return rf"""\A\{{ *+(?>{_COLUMN_PATTERN})*?['"]{name}['"] *+: *+\{{ *+({_ENTRIES_PATTERN})"""


def _parse_string_literal(literal: Column) -> Column:
    r"""Decode a Python string literal. Except for ``\x``, its escape sequences match those of lenient JSON."""
    as_json = F.concat(
        F.lit("["),
        F.regexp_replace(literal, r"(?<!\\)((?:\\\\)*+)\\x", r"$1\\u00"),
        F.lit("]"),
    )
    unescaped = F.get(
        F.from_json(
            as_json, "array<string>", {"allowBackslashEscapingAnyCharacter": "true"}
        ),
        0,
    )
    is_quoted = literal.startswith("'") | literal.startswith('"')
    return F.when(literal.contains("\\"), unescaped).when(
        is_quoted, F.substring(literal, 2, F.length(literal) - 2)
    )
