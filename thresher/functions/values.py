"""Strict casts to numeric, categorical and other types. Invalid values become null instead of raising an error.

Per-column casts are written as SQL strings to keep query plan construction fast on tables with a thousand
columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
)

DECIMAL_PATTERN = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"

# Regex that a trimmed string must match to parse as each type. Spark's casts are much more lenient ('1d', 'yes').
TEXT_FORMATS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": DECIMAL_PATTERN,
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "(?i:true|false)",
}


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, so that dots and spaces are treated as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without interpreting dots as nested field access."""
    return F.col(quote_identifier(name))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite doubles with null, and normalize -0.0 to 0."""
    value = F.col(value) if isinstance(value, str) else value
    # x - x is NaN exactly when x is not finite.
    return F.nanvl(value - value + value, F.lit(None))


def matches_format_sql(sql_expr: str, data_type: str) -> str:
    """Build a SQL predicate that checks whether ``sql_expr`` matches the text format of ``data_type``."""
    return rf"trim({sql_expr}) RLIKE r'\A{TEXT_FORMATS[data_type]}\z'"


def parse_text(sql_expr: str, data_type: str) -> Column:
    """Parse the string-valued ``sql_expr`` as ``data_type``. The value is unchanged if the target type is string."""
    if data_type == "string":
        return F.expr(sql_expr)
    if data_type not in TEXT_FORMATS:
        return F.expr(f"try_cast(trim({sql_expr}) AS {data_type})")
    cast_sql = f"try_cast(IF({matches_format_sql(sql_expr, data_type)}, {sql_expr}, NULL) AS {data_type})"
    return F.expr(_finite_sql(cast_sql) if data_type == "double" else cast_sql)


def number_of(df: DataFrame, name: str) -> Column:
    """Cast a column of ``df`` to a finite double, or return null if the column is missing."""
    source_type = _column_type(df, name)
    if isinstance(source_type, StringType):
        return parse_text(quote_identifier(name), "double")
    if isinstance(source_type, (IntegralType, BooleanType)):
        return F.expr(f"CAST({quote_identifier(name)} AS DOUBLE)")
    if isinstance(source_type, NumericType):
        return F.expr(_finite_sql(f"CAST({quote_identifier(name)} AS DOUBLE)"))
    return F.expr("CAST(NULL AS DOUBLE)")


def level_of(df: DataFrame, name: str) -> Column:
    """Cast a column of ``df`` to string without normalizing it, or return null if the column is missing."""
    return F.expr(
        f"CAST({'NULL' if _column_type(df, name) is None else quote_identifier(name)} AS STRING)"
    )


def array_or_empty(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so that predicate pushdown does not duplicate it."""
    return F.explode(F.array(value))


def _finite_sql(sql_expr: str) -> str:
    return f"nanvl({sql_expr} - {sql_expr} + {sql_expr}, NULL)"


def _column_type(df: DataFrame, name: str) -> DataType | None:
    return df.schema[name].dataType if name in df.schema.names else None
