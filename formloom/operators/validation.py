"""Validate answers against the rules in the data dictionary."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.functions.branching import parse_branching_logic
from formloom.functions.cells import (
    any_checked,
    as_column,
    evaluate_once,
    string_map_literal,
)
from formloom.functions.values import (
    parse_iso_date,
    parse_plain_integer,
    parse_plain_number,
)
from formloom.names import FORM, get_id_columns
from formloom.operators.tables import (
    DerivedColumn,
    create_local_table,
    melt,
    melt_derived,
)
from formloom.plans.dictionary import Field, exported_fields, candidate_field_names
from formloom.plans.forms import Form, get_form_by_name

logger = logging.getLogger(__name__)

_VALIDATION_FORMATS = ("integer", "number", "date_ymd")
_RULES_SCHEMA = "field_name string, codes array<string>, format string, lowest string, highest string"


def find_invalid_answers(export: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per answer that violates its field's validation rules.

    `problem` is the first failed check, in order: 'unlisted_code', 'bad_format', 'out_of_range'.
    """
    id_columns = get_id_columns(export.columns)
    fields_to_validate = [
        field
        for field in exported_fields(fields, export.columns)
        if field.is_single_choice or field.validation in _VALIDATION_FORMATS
    ]
    rules = create_local_table(
        export.sparkSession, map(_build_rule_row, fields_to_validate), _RULES_SCHEMA
    ).withColumns(
        {
            "lowest": _to_comparable_number("lowest"),
            "highest": _to_comparable_number("highest"),
        }
    )
    numeric_value = F.col("magnitude")
    problem = (
        F.when(~F.array_contains("codes", F.col("answer")), "unlisted_code")
        .when(
            F.col("format").isin(*_VALIDATION_FORMATS) & numeric_value.isNull(),
            "bad_format",
        )
        .when(
            (numeric_value < F.col("lowest")) | (numeric_value > F.col("highest")),
            "out_of_range",
        )
    )
    # Safe to broadcast: there is at most one rule per export column.
    return (
        melt(export, id_columns, [field.name for field in fields_to_validate])
        .join(F.broadcast(rules), "field_name")
        .withColumn("magnitude", evaluate_once(_to_comparable_number("answer")))
        .select(*id_columns, "field_name", "answer", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def _build_rule_row(field: Field) -> tuple:
    codes = list(field.labels) if field.is_single_choice else None
    return field.name, codes, field.validation, field.minimum, field.maximum


def _to_comparable_number(column: str) -> Column:
    """Parse a string column in the rule's `format` to a number for range checks, or else null."""
    rule_format = F.col("format")
    return (
        F.when(rule_format == "integer", parse_plain_integer(column, "double"))
        .when(rule_format == "number", parse_plain_number(column))
        .when(rule_format == "date_ymd", F.unix_date(parse_iso_date(column)))
    )


def find_hidden_answers(export: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per `answer` to a field that its branching logic should have hidden.

    Fields whose logic `parse_branching_logic` cannot parse are skipped with a warning.
    """
    conditional_fields = [
        f for f in exported_fields(fields, export.columns) if f.branching_logic
    ]
    hidden_answers = (
        DerivedColumn(
            field.name,
            F.when(~is_visible, as_column(field.name)),
            _count_column_references(field),
        )
        for field, is_visible in _display_conditions(conditional_fields, export.columns)
    )
    return melt_derived(export, get_id_columns(export.columns), hidden_answers)


def find_missing_answers(
    export: DataFrame, fields: Sequence[Field], forms: Sequence[Form]
) -> DataFrame:
    """Return one row for each required field left unanswered in a row of its `form`.

    If the field was visible, `problem` is 'empty', or 'no_tick' for a checkbox field. If its
    branching logic cannot be parsed, `problem` is 'unchecked' and the row needs manual review.
    Forms that were skipped entirely are not reported.
    """
    fields_by_name: dict[str, Field] = {}
    for field in fields:
        fields_by_name.setdefault(field.name, field)
    required_checks = []
    for field in (field for field in fields_by_name.values() if field.is_required):
        form, logic = get_form_by_name(forms, field.form), field.branching_logic
        option_columns = [
            name
            for name in form.checkboxes
            if field.name in candidate_field_names(name)
        ]
        if field.name not in form.checks and not option_columns:
            continue
        is_scalar = field.name in form.checks
        is_answered = (
            as_column(field.name) != "" if is_scalar else any_checked(option_columns)
        )
        is_visible = (
            parse_branching_logic(logic, export.columns) if logic else F.lit(True)
        )
        missing_reason = "empty" if is_scalar else "no_tick"
        problem = (
            "unchecked" if is_visible is None else F.when(is_visible, missing_reason)
        )
        is_missing = form.holds_row() & ~is_answered.eqNullSafe(True)
        width = _count_column_references(field) + len(form.checks) + len(option_columns)
        required_checks.append(
            DerivedColumn(field.name, F.when(is_missing, problem), width)
        )
    missing = melt_derived(
        export, get_id_columns(export.columns), required_checks, value_as="problem"
    )
    form_by_field = string_map_literal(
        {check.name: fields_by_name[check.name].form for check in required_checks}
    )
    return missing.select(
        *missing.columns[:-1], form_by_field[F.col("field_name")].alias(FORM), "problem"
    )


def _display_conditions(
    fields: Iterable[Field], columns: Collection[str]
) -> Iterator[tuple[Field, Column]]:
    for field in fields:
        logic = field.branching_logic
        is_visible = parse_branching_logic(logic, columns) if logic else F.lit(True)
        if is_visible is None:
            logger.warning("not checking %s: %r", field.name, logic)
        else:
            yield field, is_visible


def _count_column_references(field: Field) -> int:
    """Count the field's own column plus each column reference in its branching logic."""
    return 1 + (field.branching_logic or "").count("[")
