"""Parse numbers and dates from strings. Malformed input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formloom.functions.cells import ColumnOrName, as_column

WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, a trailing newline is not ignored."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace '' with null. A space, '0' and 'NA' are not considered empty."""
    return F.nullif(as_column(text), F.lit(""))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a manually entered number as a double.

    Allows surrounding whitespace, a sign, a fractional part and an exponent.
    """
    number = F.regexp_extract(
        as_column(text), rf"\A{WHITESPACE_PATTERN}({_DECIMAL}){WHITESPACE_PATTERN}\z", 1
    )
    return null_if_empty(number).cast("double")


def parse_plain_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign and optional fractional part as a double."""
    return F.when(
        full_match(text, r"-?[0-9]+(?:\.[0-9]+)?"), as_column(text).try_cast("double")
    )


def parse_plain_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign as `data_type`. Returns null on overflow."""
    return F.when(full_match(text, "-?[0-9]+"), as_column(text).try_cast(data_type))


def parse_bounded_integer(text: ColumnOrName, min_value: int, max_value: int) -> Column:
    """Parse a digits-only string as an int within the inclusive bounds. '007' parses as 7."""
    number = F.when(full_match(text, "[0-9]+"), as_column(text).try_cast("int"))
    return F.when(number.between(min_value, max_value), number)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    is_iso = full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return F.when(is_iso, as_column(text).try_cast("date"))
