"""Helpers for splitting CSV lines and message values into fields.

Spark's CSV parser repairs malformed quoting and ignores extra fields. Ingestion must reject both,
so lines are split with a regex instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either quoted, with inner quotes doubled, or unquoted up to the next comma.
CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
VALID_CSV_LINE_PATTERN = rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z"


def split_csv_line(line: Column) -> Column:
    """Split a line into fields with their quotes intact; return null if quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({CSV_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(VALID_CSV_LINE_PATTERN), quoted_fields
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = F.replace(_strip_enclosing_chars(field), F.lit('""'), F.lit('"'))
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def strip_parentheses(text: Column) -> Column:
    """Remove one enclosing pair of parentheses, if present."""
    return F.when(
        text.startswith("(") & text.endswith(")"), _strip_enclosing_chars(text)
    ).otherwise(text)


def _strip_enclosing_chars(text: Column) -> Column:
    return F.substr(text, F.lit(2), F.length(text) - 2)
