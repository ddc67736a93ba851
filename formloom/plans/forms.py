"""Derive each form's export columns and row filter from the data dictionary."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from formloom.functions.cells import any_non_empty
from formloom.names import EVENT, ID_COLUMNS, STATUS_SUFFIX, get_data_columns
from formloom.plans.cohorts import ADULT, Cohort
from formloom.plans.dictionary import NOTES, Field, candidate_field_names


@dataclass(frozen=True)
class Form:
    """The columns and row filter used to extract a form from an export.

    Attributes:
        name: The form name in the data dictionary.
        columns: The non-ID columns, in export order.
        checks: The columns that indicate the form was filled in. Checkbox columns are excluded
            because they are exported as '0' even when the form was never opened.
        notes: The free-text `notes` columns, which are excluded from the form's table.
        events: The events to keep rows for, or None for all events.
    """

    name: str
    columns: tuple[str, ...]
    checks: tuple[str, ...]
    notes: tuple[str, ...] = ()
    events: tuple[str, ...] | None = None

    @classmethod
    def absent(cls, name: str = "") -> Form:
        """Create a placeholder for a missing form. It has no columns and matches no rows."""
        return cls(name, (), ())

    @property
    def checkboxes(self) -> list[str]:
        return [name for name in self.columns if name not in self.checks]

    def holds_row(self) -> Column:
        """Return a predicate that matches the export rows belonging to this form."""
        has_answer = any_non_empty(self.checks)
        return (
            has_answer
            if self.events is None
            else has_answer & F.col(EVENT).isin(*self.events)
        )


def describe_forms(
    fields: Sequence[Field], columns: Iterable[str], cohort: Cohort = ADULT
) -> list[Form]:
    """Return all forms in dictionary order, including those with no check columns."""
    form_names = list(
        dict.fromkeys(field.form for field in fields if field.form is not None)
    )
    forms_by_data_field = defaultdict(set)
    forms_by_notes_field = defaultdict(set)
    for field in fields:
        (forms_by_notes_field if field.type == NOTES else forms_by_data_field)[
            field.name
        ].add(field.form)
    forms_by_status_column = {
        name + STATUS_SUFFIX: {name} for name in form_names if cohort.status_is_answer
    }

    columns_by_form = defaultdict(list)
    checks_by_form = defaultdict(list)
    notes_by_form = defaultdict(list)
    for column in get_data_columns(columns):
        matching_forms = set().union(
            *(
                forms_by_data_field[field_name]
                for field_name in candidate_field_names(column)
            )
        )
        status_forms = forms_by_status_column.get(column, set()) - matching_forms
        for name in matching_forms | status_forms:
            columns_by_form[name].append(column)
        for name in forms_by_data_field[column] | status_forms:
            checks_by_form[name].append(column)
        for name in forms_by_notes_field[column]:
            notes_by_form[name].append(column)
    return [
        Form(
            name,
            columns=tuple(columns_by_form[name]),
            checks=tuple(checks_by_form[name]),
            notes=tuple(notes_by_form[name]),
            events=cohort.form_events.get(name),
        )
        for name in form_names
    ]


def plan_forms(
    fields: Sequence[Field], columns: Iterable[str], cohort: Cohort = ADULT
) -> list[Form]:
    """Return the forms that produce a table (those with check columns), in dictionary order."""
    return [form for form in describe_forms(fields, columns, cohort) if form.checks]


def used_columns(forms: Iterable[Form], columns: Iterable[str]) -> list[str]:
    """Return the export columns that are ID columns or belong to at least one form."""
    used_names = set(ID_COLUMNS).union(*(form.columns for form in forms))
    return [name for name in columns if name in used_names]


def get_form_by_name(forms: Iterable[Form], name: str) -> Form:
    """Return the form with the given name, or a `Form.absent` placeholder if it is not found."""
    return next((form for form in forms if form.name == name), Form.absent(name))
