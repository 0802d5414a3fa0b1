"""Strict parsing of a CSV line into fields.

Spark's CSV reader silently repairs malformed quoting and drops lines that appear blank. A load that must
account for every line needs to detect both, so deliveries are parsed with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# A quoted field with inner quotes doubled, or a field that does not start with a quote.
# Possessive quantifiers avoid a stack overflow on long input.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
VALID_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(VALID_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Unquote a field from ``split_fields`` without trimming it. Return null if it is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unescaped).otherwise(field)
    )
