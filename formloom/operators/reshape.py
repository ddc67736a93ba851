"""Reshape an export into long and wide formats."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import (
    any_non_empty,
    quote_literal,
    quote_identifier,
    string_array_literal,
)
from formloom.functions.values import full_match, null_if_empty
from formloom.names import (
    EVENT,
    INSTANCE,
    INSTRUMENT,
    OPTION_SEPARATOR,
    RECORD,
    get_id_columns,
)
from formloom.operators.people import max_answer
from formloom.operators.tables import (
    DerivedColumn,
    create_local_table,
    melt,
    melt_derived,
)
from formloom.plans.dictionary import (
    NOTES,
    Field,
    exported_fields,
    candidate_field_names,
)


def unpivot_answers(export: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per answer: ID columns, `form`, `field_name`, `field_type` and `answer`."""
    id_columns = get_id_columns(export.columns)
    field_rows = [
        (field.name, field.form, field.type)
        for field in exported_fields(fields, export.columns)
        if field.form is not None and field.type != NOTES
    ]
    field_metadata = create_local_table(
        export.sparkSession,
        field_rows,
        "field_name string, form string, field_type string",
    )
    answers = melt(export, id_columns, [name for name, _, _ in field_rows])
    # Safe to broadcast: there is at most one metadata row per export column.
    enriched = answers.join(F.broadcast(field_metadata), "field_name", "left")
    return enriched.select(*id_columns, "form", "field_name", "field_type", "answer")


def collect_checked_options(export: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return `n_selected` and comma-separated `codes` for each input row and checkbox field.

    Fields with no checked options are omitted.
    """
    checkbox_fields = {field.name for field in fields if field.type == "checkbox"}
    option_columns: dict[str, list[str]] = defaultdict(list)
    for name in export.columns:
        for field_name in sorted(
            checkbox_fields & candidate_field_names(name) - {name}
        ):
            option_columns[field_name].append(name)

    def concat_checked_codes(field: str, columns: list[str]) -> DerivedColumn:
        """Concatenate checked codes, each prefixed with a comma. Codes cannot contain commas."""
        codes = {
            name: quote_literal("," + _option_code(field, name)) for name in columns
        }
        code_exprs = (
            f"if({quote_identifier(name)} = '1', {code}, NULL)"
            for name, code in codes.items()
        )
        return DerivedColumn(
            field, F.expr(f"concat_ws('', {', '.join(code_exprs)})"), len(columns)
        )

    id_columns = get_id_columns(export.columns)
    selections = starmap(concat_checked_codes, option_columns.items())
    return melt_derived(export, id_columns, selections, value_as="codes").select(
        *id_columns,
        "field_name",
        F.regexp_count("codes", F.lit(",")).alias("n_selected"),
        F.substr("codes", F.lit(2)).alias("codes"),
    )


def _option_code(field: str, column: str) -> str:
    """Extract the option code from a checkbox column name.

    Column names cannot contain a minus sign, so option -88 of `race` is exported as `race____88`.
    """
    code = column.removeprefix(field + OPTION_SEPARATOR)
    return "-" + code[1:] if code.startswith("_") else code


def pivot_by_event(
    export: DataFrame, fields: Sequence[str], events: Mapping[str, str]
) -> DataFrame:
    """Return one row per record and answered field, with the maximum answer at each event.

    `events` maps each event to its output column name. A visit's answers are pivoted as a single
    array, so only one row per visit is shuffled.
    """
    visits = (
        export.filter(F.col(EVENT).isin(*events) & any_non_empty(fields))
        .groupBy(RECORD, EVENT)
        .agg(F.array(*map(max_answer, fields)).alias("answers"))
    )
    pivoted = visits.groupBy(RECORD).pivot(EVENT, list(events)).agg(F.max("answers"))
    return (
        pivoted.select(
            "*",
            F.posexplode(string_array_literal(fields)).alias("_place", "field_name"),
        )
        .selectExpr(
            RECORD,
            "field_name",
            *(
                f"{quote_identifier(event)}[_place] AS {quote_identifier(name)}"
                for event, name in events.items()
            ),
        )
        .filter(any_non_empty(events.values()))
    )


def latest_instances(export: DataFrame, answer_fields: Mapping[str, str]) -> DataFrame:
    """Aggregate to one row per record, event and repeating form, to avoid fan-out in joins.

    Returns `n_instances`, `last_instance` and `last_answer`, the latest instance's value for the
    form's field in `answer_fields`. Instances are compared numerically.
    """
    group_keys = (RECORD, EVENT, INSTRUMENT)
    answer = F.coalesce(
        *(
            F.when(F.col(INSTRUMENT) == form, null_if_empty(f))
            for form, f in answer_fields.items()
        ),
        F.lit(None).cast("string"),
    )
    instances = (
        export.filter((F.col(INSTRUMENT) != "") & full_match(INSTANCE, "[0-9]{1,9}"))
        .groupBy(*group_keys, F.col(INSTANCE).try_cast("bigint").alias("instance"))
        .agg(F.max(answer).alias("answer"))
    )
    return instances.groupBy(*group_keys).agg(
        F.count("*").alias("n_instances"),
        F.max("instance").alias("last_instance"),
        F.max_by("answer", "instance").alias("last_answer"),
    )
