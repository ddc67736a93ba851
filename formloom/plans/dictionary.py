"""Parse the data dictionary, which describes each field of an export."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import quote_identifier, string_array_literal
from formloom.functions.headers import normalize_header
from formloom.names import OPTION_SEPARATOR, get_data_columns

NOTES = "notes"
MAX_FIELDS = 200_000

# Accepted headers for each Field attribute, in order of precedence: API style, then dotted style.
_HEADERS = {
    "name": ("field_name", "vr.name"),
    "form": ("form_name", "form.name"),
    "type": ("field_type", "field.type"),
    "choices": (
        "select_choices_or_calculations",
        "choices.calculations.or.slider.labels",
    ),
    "validation": (
        "text_validation_type",
        "text_validation_type_or_show_slider_number",
        "text.validation.type",
        "text.validation.type.or.show.slider.number",
    ),
    "minimum": ("text_validation_min", "text.validation.min"),
    "maximum": ("text_validation_max", "text.validation.max"),
    "branching_logic": ("branching_logic", "branching.logic"),
    "required": ("required_field", "required.field"),
}
_REQUIRED_HEADERS = ("name", "form", "type")


@dataclass(frozen=True)
class Field:
    """A field definition from one row of a data dictionary."""

    name: str
    form: str | None = None
    type: str | None = None
    choices: str | None = None
    validation: str | None = None
    minimum: str | None = None
    maximum: str | None = None
    branching_logic: str | None = None
    required: str | None = None

    @property
    def is_single_choice(self) -> bool:
        return self.type in ("radio", "dropdown", "yesno")

    @property
    def is_required(self) -> bool:
        return self.required in ("y", "Y")

    @property
    def labels(self) -> dict[str, str]:
        """Map each choice code to its label, keeping the first label for duplicate codes."""
        if self.type == "yesno":
            return {"1": "Yes", "0": "No"}
        labels: dict[str, str] = {}
        for entry in (self.choices or "").split("|"):
            code, comma, label = entry.partition(",")
            if comma:
                labels.setdefault(code.strip(" "), label.strip(" "))
        return labels


def normalize_dictionary(dictionary: DataFrame) -> DataFrame:
    """Normalize either header style to dotted column names such as `vr.name` and `form.name`."""
    single_row_df = dictionary.sparkSession.sql("VALUES (1)")
    normalized_names = single_row_df.select(
        normalize_header(string_array_literal(dictionary.columns))
    ).first()[0]
    return dictionary.toDF(*normalized_names)


def read_fields(dictionary: DataFrame) -> list[Field]:
    """Read fields from a dictionary with API or dotted headers, sorted by `line_no` if present.

    A dictionary is the schema of its export, so its size depends on the number of fields rather
    than records. It is the only table collected to the driver, and is limited to `MAX_FIELDS` rows.
    """
    available_columns = set(dictionary.columns)
    attribute_exprs = []
    for attribute, headers in _HEADERS.items():
        header = next(
            (quote_identifier(name) for name in headers if name in available_columns),
            None,
        )
        if header is None and attribute in _REQUIRED_HEADERS:
            raise ValueError(f"the data dictionary has none of the columns {headers}")
        attribute_exprs.append(f"CAST({header or 'NULL'} AS string)")
    sort_expr = "CAST(line_no AS bigint)" if "line_no" in available_columns else "0"
    attributes_df = dictionary.selectExpr(
        sort_expr, f"array({', '.join(attribute_exprs)}) AS attributes"
    )
    rows = attributes_df.filter(F.expr("attributes[0] IS NOT NULL")).head(
        MAX_FIELDS + 1
    )
    if len(rows) > MAX_FIELDS:
        raise ValueError(f"a data dictionary cannot have more than {MAX_FIELDS:,} rows")
    return [Field(*row.attributes) for row in sorted(rows, key=lambda row: row[0])]


def exported_fields(fields: Iterable[Field], columns: Iterable[str]) -> list[Field]:
    """Return the first definition of each field whose name matches a non-ID column."""
    field_by_name: dict[str, Field] = {}
    for field in fields:
        field_by_name.setdefault(field.name, field)
    return [
        field_by_name[name]
        for name in get_data_columns(columns)
        if name in field_by_name
    ]


def candidate_field_names(column: str) -> set[str]:
    """Return the field names a column could map to, e.g. `race___1` and `race` for `race___1`."""
    separator_positions = (
        i for i in range(len(column)) if column.startswith(OPTION_SEPARATOR, i)
    )
    return {column, *(column[:i] for i in separator_positions)}
