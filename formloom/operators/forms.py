"""Split a wide export into one table per form, and stack or union form tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import (
    quote_literal,
    quote_identifier,
    format_key_value_pairs,
)
from formloom.functions.values import null_if_empty
from formloom.names import FORM, get_data_columns, get_id_columns
from formloom.operators.tables import pack_scan_groups, union_all
from formloom.plans.forms import Form


def extract_form_table(
    export: DataFrame, form: Form, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract one form's rows from the export.

    The output columns are `keep`, the id columns, the form's columns in export order, and `form`.
    This is a filter and a projection, so it needs no shuffle and reads only the form's columns.
    """
    columns = [*keep, *get_id_columns(export.columns), *form.columns]
    return export.filter(form.holds_row()).selectExpr(
        *map(quote_identifier, columns), f"{quote_literal(form.name)} AS {FORM}"
    )


def split_forms(
    export: DataFrame, forms: Iterable[Form], keep: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return one table per form, keyed by form name."""
    return {form.name: extract_form_table(export, form, keep) for form in forms}


def stack_forms(export: DataFrame, forms: Sequence[Form]) -> DataFrame:
    """Stack the rows of all forms into one table, so that they can share a single shuffle.

    The output columns are `form`, the id columns, and the parallel arrays `names` and `answers`,
    sorted by name. Small forms share a scan of the export.
    """
    groups = pack_scan_groups(
        forms or [Form.absent()], lambda f: len(f.checks) + len(f.columns)
    )
    return union_all(_stack_group(export, group) for group in groups)


def _stack_group(export: DataFrame, forms: Sequence[Form]) -> DataFrame:
    id_columns = get_id_columns(export.columns)
    columns_per_form = [sorted(form.columns) for form in forms]
    answers = (
        F.when(
            form.holds_row(), F.expr(_sql_string_array(map(quote_identifier, columns)))
        )
        for form, columns in zip(forms, columns_per_form, strict=True)
    )
    # A separate projection still gets codegen when a form is too wide to compile with the explode.
    packed = export.select(*id_columns, F.array(*answers).alias("answers"))
    exploded = packed.select(
        *id_columns, F.posexplode_outer("answers").alias("_form_no", "answers")
    )
    return exploded.filter("answers IS NOT NULL").selectExpr(
        f"{_sql_string_array(quote_literal(form.name) for form in forms)}[_form_no] AS {FORM}",
        *id_columns,
        f"array({', '.join(_sql_string_array(map(quote_literal, columns)) for columns in columns_per_form)})[_form_no] AS names",
        "answers",
    )


def stack_answers(export: DataFrame, forms: Sequence[Form]) -> DataFrame:
    """Like `stack_forms`, but normalize '' to null so that equivalent rows compare equal."""
    return stack_forms(export, forms).withColumn(
        "answers", F.transform("answers", null_if_empty)
    )


def stack_form_keys(export: DataFrame, forms: Sequence[Form]) -> DataFrame:
    """Like `stack_forms`, but omit the answers, which takes fewer scans."""
    key_only_forms = [replace(form, columns=()) for form in forms]
    return stack_forms(export, key_only_forms).drop("names", "answers")


def stack_form_tables(
    tables: Mapping[str, DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Like `stack_forms`, for one or more forms that are already split into tables."""

    def stack_table(form: str, table: DataFrame) -> DataFrame:
        names = sorted(get_answer_columns(table, keep))
        return table.selectExpr(
            f"{quote_literal(form)} AS {FORM}",
            *map(quote_identifier, [*keep, *get_id_columns(table.columns)]),
            f"{_sql_string_array(map(quote_literal, names))} AS names",
            f"{_sql_string_array(map(quote_identifier, names))} AS answers",
        )

    return union_all(stack_table(form, table) for form, table in tables.items())


def _sql_string_array(expressions: Iterable[str]) -> str:
    return f"CAST(array({', '.join(expressions)}) AS array<string>)"


def unstack_form(stacked: DataFrame, form: Form) -> DataFrame:
    """Extract one form from a stacked table, in the format returned by `extract_form_table`."""
    column_index = {name: i for i, name in enumerate(sorted(form.columns))}
    return stacked.filter(f"{FORM} = {quote_literal(form.name)}").selectExpr(
        *get_id_columns(stacked.columns),
        *(
            f"answers[{column_index[name]}] AS {quote_identifier(name)}"
            for name in form.columns
        ),
        f"{quote_literal(form.name)} AS {FORM}",
    )


def get_answer_columns(table: DataFrame, keep: Sequence[str] = ()) -> list[str]:
    """Return the names of a form table's answer columns."""
    return [
        name for name in get_data_columns(table.columns) if name not in (FORM, *keep)
    ]


def render_answers(stacked: DataFrame) -> DataFrame:
    """Replace a stacked table's arrays with `n_answers` and `cells`, a string like 'a=1|b=2'."""
    rendered = {
        "n_answers": F.size(F.filter("answers", lambda answer: answer != "")),
        "cells": format_key_value_pairs("names", "answers"),
    }
    return stacked.withColumns(rendered).drop("names", "answers")


def union_form_tables(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Union one form's tables across cohorts and dates. `tables` is keyed by (cohort, date).

    Columns are matched by name. A column missing from a source is null in that source's rows.
    """
    tagged = (
        table.selectExpr(
            f"{quote_literal(cohort)} AS cohort", f"{quote_literal(dt)} AS dt", "*"
        )
        for (cohort, dt), table in tables.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)
