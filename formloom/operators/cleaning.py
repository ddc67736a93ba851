"""Apply recodes and date cleaning to DataFrames. None of these transformations causes a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from formloom.functions.cells import as_column, string_map_literal
from formloom.functions.dates import partial_date
from formloom.functions.recodes import binarize, flip_binary
from formloom.functions.values import (
    parse_iso_date,
    parse_plain_integer,
    parse_plain_number,
)
from formloom.plans.dictionary import Field, exported_fields, candidate_field_names

_PARSERS = {
    "integer": parse_plain_integer,
    "number": parse_plain_number,
    "date_ymd": parse_iso_date,
}


def binarize_columns(
    df: DataFrame, columns: Iterable[str], yes: Sequence, missing: Sequence = ()
) -> DataFrame:
    """Recode each column to 1, 0 or null; see `binarize`.

    Codes may be strings or numbers and are converted to match each column's type. NaN is treated
    as missing.
    """

    def recode(name: str) -> Column:
        convert = float if _is_numeric(df, name) else str
        return binarize(
            _answer_column(df, name), map(convert, yes), map(convert, missing)
        )

    return df.withColumns({name: recode(name) for name in columns})


def flip_columns(df: DataFrame, output_names: Mapping[str, str]) -> DataFrame:
    """Add the inverse of each column in `output_names` under its mapped name; see `flip_binary`."""
    return df.withColumns(
        {
            output_name: flip_binary(_answer_column(df, name))
            for name, output_name in output_names.items()
        }
    )


def add_partial_dates(
    df: DataFrame, prefixes: Iterable[str], as_of_year: int | None = None
) -> DataFrame:
    """Add a `{prefix}_date` column for each prefix; see `partial_date`."""
    return df.withColumns({f"{p}_date": partial_date(p, as_of_year) for p in prefixes})


def apply_dictionary(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Apply the data dictionary's labels and types to a DataFrame's string columns.

    Single-choice codes become labels, checkbox options become booleans, and validated text fields
    become bigint, double or date. Values that fail validation become null. Other columns remain
    strings.
    """
    checkbox_fields = {field.name for field in fields if field.type == "checkbox"}
    typed_columns = {
        name: F.when(as_column(name).isin("0", "1"), as_column(name) == "1")
        for name in df.columns
        if checkbox_fields & (candidate_field_names(name) - {name})
    }
    for field in exported_fields(fields, df.columns):
        if field.is_single_choice:
            typed_columns[field.name] = F.try_element_at(
                string_map_literal(field.labels), as_column(field.name)
            )
        elif field.validation in _PARSERS:
            typed_columns[field.name] = _null_if_out_of_range(field)
    return df.withColumns(typed_columns)


def _null_if_out_of_range(field: Field) -> Column:
    parse = _PARSERS[field.validation]
    value = parse(field.name)
    min_value, max_value = (
        parse(F.lit(bound or "")) for bound in (field.minimum, field.maximum)
    )
    return F.when((value < min_value) | (value > max_value), F.lit(None)).otherwise(
        value
    )


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def _answer_column(df: DataFrame, name: str) -> Column:
    if _is_numeric(df, name):
        return F.nanvl(as_column(name).cast("double"), F.lit(None))
    return as_column(name)
