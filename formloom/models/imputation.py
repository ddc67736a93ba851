"""Multiple imputation of an export's answers, and pooling of estimates across imputed datasets."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import any_non_empty, as_column, string_array_literal
from formloom.functions.values import (
    null_if_empty,
    parse_plain_integer,
    parse_plain_number,
)
from formloom.models.batches import COPY
from formloom.models.chained import impute_table
from formloom.names import BASELINE, EVENT, RECORD, REFUSED
from formloom.operators.joins import join_by_key
from formloom.plans.dictionary import Field
from formloom.sources.scratch import materialize, scratch_folder, scratch_path

_IMPUTED_FIELDS_COLUMN = "imputed_fields"
_ADDED_VISIT_COLUMN = "is_added_visit"


@dataclass(frozen=True)
class Variable:
    """A variable to impute: categorical if it has `codes`, otherwise numeric within the bounds."""

    name: str
    codes: tuple[str, ...] = ()
    lowest: float = -math.inf
    highest: float = math.inf
    is_whole: bool = False

    def encoded(self) -> Column:
        """Encode the answer as a number or category index, or null if it is not valid."""
        if self.codes:
            indices = F.sequence(F.lit(0), F.lit(len(self.codes) - 1)).cast(
                "array<double>"
            )
            return F.map_from_arrays(string_array_literal(self.codes), indices)[
                as_column(self.name)
            ]
        answer = F.nullif(as_column(self.name), F.lit(REFUSED))
        number = (
            parse_plain_integer(answer, "double")
            if self.is_whole
            else parse_plain_number(answer)
        )
        return F.when(number.between(self.lowest, self.highest), number)

    def decoded(self) -> Column:
        """Invert `encoded`, returning the code string or the number clamped to its bounds."""
        value = as_column(self.name)
        if self.codes:
            return F.get(string_array_literal(self.codes), value.cast("int"))
        clamped = F.least(F.greatest(value, F.lit(self.lowest)), F.lit(self.highest))
        return F.when(value.isNotNull(), F.rint(clamped) if self.is_whole else clamped)


def get_imputable_variables(fields: Sequence[Field]) -> list[Variable]:
    """Return a `Variable` for each single-choice or numeric field without branching logic."""
    variables = []
    for field in fields:
        codes = tuple(code for code in field.labels if code != REFUSED)
        if field.branching_logic:
            continue
        if field.is_single_choice and codes:
            variables.append(Variable(field.name, codes))
        elif field.validation in ("integer", "number"):
            bounds = _parse_bound(field.minimum, -math.inf), _parse_bound(
                field.maximum, math.inf
            )
            variables.append(
                Variable(field.name, (), *bounds, field.validation == "integer")
            )
    return variables


def _parse_bound(text: str | None, default: float) -> float:
    try:
        return float(text)
    except (TypeError, ValueError):
        return default


def impute_answers(
    export_df: DataFrame,
    per_person: Sequence[Variable],
    per_visit: Sequence[Variable],
    *,
    copies: int = 5,
    passes: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return `copies` imputed datasets of an export's answers, numbered from 1 in `imputation_no`.

    Each dataset has a row per record at baseline, and at every other event with a `per_visit`
    answer. Valid answers are kept; empty, refused and invalid ones are imputed and listed in
    `imputed_fields`. Person-level variables are imputed first, with the person's visit means as
    auxiliary predictors, so they are constant across that person's rows. A field with no observed
    values stays null. `is_added_visit` flags a baseline row that does not exist in the export.
    """
    spark = export_df.sparkSession
    variables = [*per_person, *per_visit]
    impute = partial(impute_table, passes=passes, seed=seed)
    person_cols = [v.name for v in per_person]
    visit_cols = [v.name for v in per_visit]
    # Map rows without visit-level answers to baseline, so that everyone gets a baseline row.
    event = F.when(any_non_empty(visit_cols), F.col(EVENT)).otherwise(BASELINE)
    observed_aggs = {variable.name: F.max(variable.encoded()) for variable in variables}
    observed_df = _aggregate_by_key(
        export_df.withColumn(_ADDED_VISIT_COLUMN, ~F.col(EVENT).eqNullSafe(event)),
        [RECORD, event.alias(EVENT)],
        observed_aggs | {_ADDED_VISIT_COLUMN: F.bool_and(_ADDED_VISIT_COLUMN)},
    )
    person_aggs = {name: F.max(as_column(name)) for name in person_cols}
    visit_means = {f"_mean_{name}": F.avg(as_column(name)) for name in visit_cols}

    with scratch_folder(spark, "imputation") as scratch_dir:
        observed_df = materialize(observed_df, f"{scratch_dir}/observed")
        people_df = (
            _aggregate_by_key(observed_df, [RECORD], person_aggs | visit_means)
            .withColumn(_IMPUTED_FIELDS_COLUMN, _null_field_names(person_cols))
            .withColumn(COPY, F.explode(F.sequence(F.lit(1), F.lit(copies))))
        )
        levels = _count_levels([*per_person, *map(Variable, visit_means)])
        people_df = impute(people_df, levels, [RECORD], f"{scratch_dir}/people").drop(
            *visit_means
        )

        visits_df = join_by_key(
            observed_df.drop(*person_cols), people_df, [RECORD], "inner"
        )
        imputed_fields = F.concat_ws(
            ",",
            null_if_empty(_IMPUTED_FIELDS_COLUMN),
            null_if_empty(_null_field_names(visit_cols)),
        )
        visits_df = visits_df.withColumn(_IMPUTED_FIELDS_COLUMN, imputed_fields)
        path = scratch_path(spark, "imputed-visits")
        visits_df = impute(visits_df, _count_levels(variables), [RECORD, EVENT], path)
    answers = (variable.decoded().alias(variable.name) for variable in variables)
    return visits_df.select(
        COPY, RECORD, EVENT, *answers, _IMPUTED_FIELDS_COLUMN, _ADDED_VISIT_COLUMN
    )


def _count_levels(variables: Sequence[Variable]) -> dict[str, int]:
    return {variable.name: len(variable.codes) for variable in variables}


def _aggregate_by_key(
    df: DataFrame, key: Sequence, aggregates: Mapping[str, Column]
) -> DataFrame:
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.groupBy(*key).agg(*agg_exprs) if agg_exprs else df.select(*key).distinct()


def _null_field_names(names: Sequence[str]) -> Column:
    return F.concat_ws(",", *(F.when(as_column(name).isNull(), name) for name in names))


def pool_means(
    imputed_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Pool the per-group mean of `value_col` across imputations using Rubin's rules.

    Rows within an imputation must be independent. Non-finite values are ignored, as is an
    imputation with fewer than two values in the group. Returns `n_copies`, their total `n_values`
    and the `pooled_mean`. With at least two imputations, it also gives `std_error` and
    `missing_information`, the fraction of the variance attributable to imputation.
    """
    per_imputation_df = (
        imputed_df.filter(F.abs(value_col) < math.inf)
        .groupBy(*group_cols, COPY)
        .agg(
            F.count("*").alias("n"),
            F.avg(value_col).alias("mean"),
            F.var_samp(value_col).alias("variance"),
        )
        .filter("n > 1")
    )
    between_var = (1 + 1 / F.count("*")) * F.var_samp("mean")
    total_var = F.avg(F.col("variance") / F.col("n")) + between_var
    return per_imputation_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_copies"),
        F.sum("n").alias("n_values"),
        F.avg("mean").alias("pooled_mean"),
        F.sqrt(total_var).alias("std_error"),
        F.try_divide(between_var, total_var).alias("missing_information"),
    )
