"""Aggregate an export to one row per record.

Conflicting values resolve to the lexicographic maximum. The choice is arbitrary but deterministic,
is unaffected by row order and duplicates, and allows partial aggregation before the shuffle,
regardless of how many rows a record has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import any_non_empty, as_column
from formloom.functions.recodes import study_group
from formloom.functions.values import null_if_empty
from formloom.names import BASELINE, EVENT, RECORD

VACCINE_FORM = "vaccine_status"
VACCINE_FIELD = "vacc_vaccyn"
STUDY_GROUP_FIELDS = ("infect_yn", "acute_yn")


def max_answer(field: str, event: str | None = None) -> Column:
    """Aggregate a field to its maximum non-empty value, optionally restricted to one event.

    Values are compared as strings, so '9' is greater than '10'.
    """
    answer = null_if_empty(field)
    return F.max(answer if event is None else F.when(F.col(EVENT) == event, answer))


def filter_answered_rows(export: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return rows with a value in any of `fields`, plus a null placeholder row for every record.

    Taking the max of strings requires a sort, and most rows of a sparse export contribute no value.
    """
    answered = export.filter(any_non_empty(fields)).select(
        RECORD, EVENT, *map(as_column, fields)
    )
    return answered.unionByName(
        export.select(RECORD).distinct(), allowMissingColumns=True
    )


def aggregate_by_record(
    df: DataFrame, fields: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return one row per record with the maximum answer to each field and any named aggregates."""
    agg_exprs = {field: max_answer(field) for field in fields} | aggregates
    return df.groupBy(RECORD).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def assign_study_groups(export: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per record with its nullable `study_grp` and any named aggregates."""
    records = aggregate_by_record(export, STUDY_GROUP_FIELDS, **aggregates)
    return records.select(RECORD, study_group().alias("study_grp"), *aggregates)


def build_study_group_lookup(export: DataFrame) -> DataFrame:
    """Run `assign_study_groups` on enrollment answers only, for use as the right side of a join."""
    return assign_study_groups(export.filter(any_non_empty(STUDY_GROUP_FIELDS)))


def summarize_vaccination(df: DataFrame) -> DataFrame:
    """Return each record's maximum vaccination answer at baseline and across all events.

    The output columns are `vacc_base_f` and `vacc_vaccyn_max`, respectively.
    """
    return aggregate_by_record(
        df,
        vacc_base_f=max_answer(VACCINE_FIELD, BASELINE),
        vacc_vaccyn_max=max_answer(VACCINE_FIELD),
    )
