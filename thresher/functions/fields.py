"""Column expressions for parsing delimited text lines."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a line on a single-character delimiter, preserving empty fields.

    A field is quoted if it starts with a double quote and the next double quote ends it. Quoted fields may contain the
    delimiter, and their enclosing quotes are stripped. Any other quote is treated as a literal character.
    """
    escaped_delimiter = re.escape(delimiter)
    opening_quote = f'(?:"(?=[^"]*+"{escaped_delimiter}))?+'
    field_pattern = (
        f'{opening_quote}((?<=")[^"]*+|[^{escaped_delimiter}]*+)"?{escaped_delimiter}'
    )
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, escaped_delimiter)
    )


def is_blank(text: Column) -> Column:
    """Return whether a string is empty or contains only spaces."""
    return F.trim(text) == ""
