"""Site monitoring reports on form completion, unscheduled rows and dropped rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import (
    any_non_empty,
    any_checked,
    quote_identifier,
    string_array_literal,
)
from formloom.functions.recodes import site_code
from formloom.names import EVENT, FORM, RECORD, STATUS_SUFFIX
from formloom.operators.forms import stack_form_keys
from formloom.operators.joins import join_by_key
from formloom.operators.tables import DerivedColumn, melt_derived
from formloom.plans.forms import Form

# Maps each output column to the form status code it counts.
_STATUS_COUNTS = {"n_complete": 2, "n_unverified": 1, "n_incomplete": 0}


def count_dropped_rows(export: DataFrame, forms: Sequence[Form]) -> DataFrame:
    """Count rows that contain data but are excluded from the form table, by site, form and reason.

    `forms` must include every form returned by `describe_forms`. `reason` is 'wrong_event',
    'checkbox_only' or 'notes_only'.
    """

    def build_drop_reason(form: Form) -> DerivedColumn:
        reason = (
            F.when(form.holds_row(), F.lit(None))
            .when(any_non_empty(form.checks), "wrong_event")
            .when(any_checked(form.checkboxes), "checkbox_only")
            .when(any_non_empty(form.notes), "notes_only")
        )
        return DerivedColumn(
            form.name, reason, len(form.checks + form.columns + form.notes)
        )

    candidate_forms = [
        f for f in forms if f.events is not None or f.checkboxes or f.notes
    ]
    return (
        melt_derived(
            export, [RECORD], map(build_drop_reason, candidate_forms), FORM, "reason"
        )
        .groupBy(site_code().alias("site"), FORM, "reason")
        .agg(F.count("*").alias("n_rows"), F.count_distinct(RECORD).alias("n_records"))
    )


def _scheduled_forms(event_map: DataFrame) -> DataFrame:
    events = event_map.groupBy(F.col("unique_event_name").alias(EVENT))
    return events.agg(F.collect_set(FORM).alias("forms_due"))


def form_completion(export: DataFrame, event_map: DataFrame) -> DataFrame:
    """Count records by completion status for each site, event and scheduled form.

    Only records with rows at the event are counted, each with its highest status across those rows.
    """
    status_columns = [name for name in export.columns if name.endswith(STATUS_SUFFIX)]
    form_names = string_array_literal(
        name.removesuffix(STATUS_SUFFIX) for name in status_columns
    )
    status_exprs = (
        f"max(find_in_set({quote_identifier(name)}, '0,1,2')) - 1"
        for name in status_columns
    )
    statuses = F.expr(
        f"CAST(array({', '.join(status_exprs)}) AS array<int>) AS statuses"
    )
    status = F.col("status")
    counts = (
        export.groupBy(RECORD, EVENT)
        .agg(statuses)
        .select(RECORD, EVENT, F.posexplode_outer("statuses").alias("at", "status"))
        .groupBy(site_code().alias("site"), EVENT, "at")
        .agg(
            F.count("*").alias("n_due"),
            *(
                F.count_if(status == code).alias(name)
                for name, code in _STATUS_COUNTS.items()
            ),
            F.count_if(status.isNull() | (status < 0)).alias("n_no_status"),
        )
        .withColumn("at", F.get(form_names, "at"))
        .withColumnRenamed("at", FORM)
    )
    return (
        counts.join(_scheduled_forms(event_map), EVENT)
        .filter(F.array_contains("forms_due", F.col(FORM)))
        .select(
            *counts.columns,
            (F.col("n_complete") / F.col("n_due")).alias("complete_share"),
        )
    )


def unscheduled_rows(
    export: DataFrame, forms: Sequence[Form], event_map: DataFrame
) -> DataFrame:
    """Count rows at events where their form is not scheduled, by form, record and event.

    `event_known` indicates whether the event appears in the event map.
    """
    forms_due = F.col("forms_due")
    return (
        join_by_key(
            stack_form_keys(export, forms), _scheduled_forms(event_map), [EVENT]
        )
        .filter(forms_due.isNull() | ~F.array_contains(forms_due, F.col(FORM)))
        .groupBy(FORM, RECORD, EVENT)
        .agg(
            F.count("*").alias("n_rows"),
            F.bool_or(forms_due.isNotNull()).alias("event_known"),
        )
    )
