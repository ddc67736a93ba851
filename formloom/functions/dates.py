"""Clean manually entered years and months and derive dates from them."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from formloom.functions.cells import ColumnOrName, as_column, string_array_literal
from formloom.functions.values import WHITESPACE_PATTERN, parse_decimal

FIRST_STUDY_YEAR = 2019
DEFAULT_MONTH = 6
YEAR_SUFFIX = "_dty"
MONTH_SUFFIX = "_dtm"


def _parse_study_year(two_digits: Column, as_of_year: int | None) -> Column:
    last_year = as_of_year or datetime.date.today().year
    valid_years = string_array_literal(
        f"{year % 100:02d}" for year in range(FIRST_STUDY_YEAR, last_year + 1)
    )
    return F.when(
        F.array_contains(valid_years, two_digits), two_digits.try_cast("int") + 2000
    )


def clean_year(year: ColumnOrName, as_of_year: int | None = None) -> Column:
    """Infer the four-digit year from the last two characters after trimming whitespace.

    Both '21' and the typo '1921' become 2021. Years before 2019 or after `as_of_year` become null.
    `as_of_year` defaults to the current year; pass it explicitly for reproducible runs.
    """
    two_digits = F.regexp_extract(
        as_column(year), rf"([0-9]{{2}}){WHITESPACE_PATTERN}\z", 1
    )
    return _parse_study_year(two_digits, as_of_year)


def clean_month(month: ColumnOrName) -> Column:
    """Parse the month as a double from 0 to 12, or null if invalid. Fractions are preserved."""
    number = parse_decimal(month)
    return F.when(number.between(0, 12), F.abs(number))


def partial_date(prefix: str, as_of_year: int | None = None) -> Column:
    """Return the first day of the month given by `{prefix}_dty` and `{prefix}_dtm`.

    The year is parsed as in `clean_year`, but without trimming. The month is rounded half up and
    defaults to June if missing or invalid. Returns null if there is no valid year or the month
    is 0.
    """
    year = _parse_study_year(
        F.substring(as_column(prefix + YEAR_SUFFIX), -2, 2), as_of_year
    )
    rounded_month = F.round(clean_month(prefix + MONTH_SUFFIX)).cast("int")
    month = F.nullif(F.coalesce(rounded_month, F.lit(DEFAULT_MONTH)), F.lit(0))
    return F.make_date(year, month, F.lit(1))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))
