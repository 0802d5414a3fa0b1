"""Date parsing, month number conversions and cyclical encoding."""

from __future__ import annotations

import math
from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    concat_ws,
    get,
    last_day,
    lit,
    pmod,
    raise_error,
    substring_index,
    when,
)

# day.month.year with 1-2, 1-2 and 4 digits. Year 0000 is rejected.
DAY_MONTH_YEAR_PATTERN = r"\A[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"

# yyyy-mm-dd with an optional midnight time suffix, which some tools append.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]00:00:00)?\z"


def parse_date(text: Column) -> Column:
    """Parse a day.month.year string. Return null for other formats and invalid dates."""
    day = substring_index(text, ".", 1)
    month = substring_index(substring_index(text, ".", 2), ".", -1)
    year = substring_index(text, ".", -1)
    # A cast is faster than parsing with a format and does not depend on the session's time parser policy.
    return when(
        text.rlike(DAY_MONTH_YEAR_PATTERN),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-mm-dd string. Return null for other formats and invalid dates."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def require_date(text: Column) -> Column:
    """Parse like ``parse_date``, but fail the job if a non-empty string is not a valid date."""
    parse_error = raise_error(concat(lit("Not a day.month.year date: "), text))
    return when(text != "", coalesce(parse_date(text), parse_error))


def block_to_month_end(block: Column, first_month: date) -> Column:
    """Return the last day of the month ``block`` months after ``first_month``, or null outside years 1-9999."""
    min_block = 12 * (MINYEAR - first_month.year) + 1 - first_month.month
    max_block = 12 * (MAXYEAR - first_month.year) + 12 - first_month.month
    return when(
        block.between(min_block, max_block),
        last_day(add_months(lit(first_month), block)),
    )


def date_to_block(date_col: Column, first_month: date) -> Column:
    """Convert a date to its month number, where ``first_month`` is 0."""
    return (
        (F.year(date_col) - first_month.year) * 12
        + F.month(date_col)
        - first_month.month
    )


def block_to_month_of_year(block: Column, first_month: date) -> Column:
    """Convert a month number to its calendar month (1-12)."""
    return (pmod(block.cast("bigint") + (first_month.month - 1), lit(12)) + 1).cast(
        "int"
    )


def cyclical_encode(position: Column, period: int = 12) -> tuple[Column, Column]:
    """Encode an integer position in a cycle as sine and cosine, rounded to 12 decimals.

    For months, this makes December equidistant from January and November.
    """
    angles = [2 * math.pi * index / period for index in range(period)]
    index = pmod(position, lit(period)).cast("int")
    # Adding 0.0 normalizes a rounded -0.0 to 0.0.
    sines = lit([round(math.sin(angle), 12) + 0.0 for angle in angles])
    cosines = lit([round(math.cos(angle), 12) + 0.0 for angle in angles])
    return get(sines, index), get(cosines, index)
