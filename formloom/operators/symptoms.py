"""Aggregate symptom answers per visit, encoded as a bitmask array in the given symptom order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import (
    WORD_BITS,
    any_code_bitmask,
    any_non_empty,
    get_bit,
    string_array_literal,
)
from formloom.names import EVENT, RECORD
from formloom.operators.joins import join_by_key
from formloom.operators.people import build_study_group_lookup

# Present: mild (1) or severe (2). Missing: unsure (98) or refused (-88).
PRESENT_CODES = ("1", "2")
MISSING_CODES = ("98", "-88")


def symptom_visits(
    export: DataFrame,
    symptoms: Sequence[str],
    extra_columns: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return one row per record and event with a non-empty value in `symptoms` or `extra_columns`.

    The output has `present` (a bitmask of the symptoms reported in any row), `n_symptoms`,
    `was_asked` (whether any symptom column is non-empty) and any named aggregates.
    """
    mask_words = [
        F.col("present")[offset // WORD_BITS]
        for offset in range(0, len(symptoms), WORD_BITS)
    ]
    return (
        export.filter(any_non_empty([*symptoms, *extra_columns]))
        .groupBy(RECORD, EVENT)
        .agg(
            any_code_bitmask(symptoms, PRESENT_CODES).alias("present"),
            F.bool_or(any_non_empty(symptoms)).alias("was_asked"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .withColumn("n_symptoms", sum(map(F.bit_count, mask_words)))
    )


def prevalence_by_group(export: DataFrame, symptoms: Sequence[str]) -> DataFrame:
    """Compute respondent counts and prevalence by study group, event and symptom."""
    answered_mask = any_code_bitmask(symptoms, ("", *MISSING_CODES), negate=True)
    visits = symptom_visits(export, symptoms, answered=answered_mask)
    bit_index = F.col("bit")
    return (
        join_by_key(visits, build_study_group_lookup(export), [RECORD])
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(len(symptoms) - 1))))
        .filter(get_bit("answered", "bit") == 1)
        .groupBy(
            "study_grp",
            EVENT,
            F.get(string_array_literal(symptoms), bit_index).alias("symptom"),
        )
        .agg(
            F.count("*").alias("n_answered"),
            F.sum(get_bit("present", "bit")).alias("n_yes"),
        )
        .withColumn("prevalence", F.col("n_yes") / F.col("n_answered"))
    )
