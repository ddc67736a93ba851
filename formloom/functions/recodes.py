"""Recode answers and derive common grouping variables for analysis."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from formloom.functions.cells import ColumnOrName, as_column, string_array_literal
from formloom.functions.values import parse_decimal
from formloom.names import EVENT, RECORD


def _is_answered(answer: Column) -> Column:
    return answer.cast("string") != ""


def binarize(
    answer: ColumnOrName, yes_codes: Iterable, missing_codes: Iterable = ()
) -> Column:
    """Map `yes_codes` to 1, empty values and `missing_codes` to null, and anything else to 0.

    A code in both lists counts as yes. Codes must match the column's data type.
    """
    answer = as_column(answer)
    is_no = _is_answered(answer) & ~answer.isin(list(missing_codes))
    return F.when(answer.isin(list(yes_codes)), 1).when(is_no, 0)


def flip_binary(answer: ColumnOrName) -> Column:
    """Map numbers equal to 1 to 0, empty values to null, and anything else to 1."""
    answer = as_column(answer)
    return F.when(parse_decimal(answer) == 1, 0).when(_is_answered(answer), 1)


def study_group(
    infected: ColumnOrName = "infect_yn", acute: ColumnOrName = "acute_yn"
) -> Column:
    """The study group, such as 'Post-acute Infected'. Null unless both answers are '0' or '1'."""
    infected = as_column(infected)
    acute = as_column(acute)
    phase = F.when(acute == "1", "Acute").when(acute == "0", "Post-acute")
    status = F.when(infected == "1", "Infected").when(infected == "0", "Uninfected")
    return F.concat(phase, F.lit(" "), status)


def site_code(record_id: ColumnOrName = RECORD) -> Column:
    """Extract the enrollment site code from characters 4 to 7 of the record ID."""
    return F.substring(as_column(record_id), 4, 4)


def visit_number(schedule: Sequence[str], event: ColumnOrName = EVENT) -> Column:
    """Return the zero-based index of an event in the visit schedule, or null if not listed."""
    position = F.array_position(string_array_literal(schedule), as_column(event)).cast(
        "int"
    )
    return F.nullif(position, F.lit(0)) - 1
