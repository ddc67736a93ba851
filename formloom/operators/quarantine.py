"""Deduplicate a release and quarantine conflicting rows so that the build can continue.

Exact duplicates collapse to one row. Rows that share a key but differ are all rejected, since there
is no way to tell which is correct. Each distinct rejected row is reported once, with `form`,
`reason`, the ID columns and a map of its `answers`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import string_array_literal
from formloom.names import FORM, RECORD, get_form_key_columns, get_id_columns
from formloom.operators.forms import (
    extract_form_table,
    stack_answers,
    stack_form_tables,
    unstack_form,
)
from formloom.operators.joins import join_by_key
from formloom.operators.keys import split_duplicate_candidates
from formloom.operators.tables import blanks_to_null
from formloom.plans.forms import Form
from formloom.sources.scratch import materialize

REPEATED_KEY = "repeated_key"
REPEATED_RECORD = "repeated_record"


def quarantine_conflicts(
    export: DataFrame, forms: Sequence[Form], scratch_dir: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return form tables with one row per key, and the rows rejected with `REPEATED_KEY`.

    Only rows with duplicate keys are compared. They are materialized under `scratch_dir`, which
    must exist until the results have been read.
    """
    candidates, unique_rows = split_duplicate_candidates(
        export, forms, f"{scratch_dir}/keys"
    )
    valid_tables = {
        form.name: blanks_to_null(extract_form_table(unique_rows, form))
        for form in forms
    }
    return resolve_duplicate_candidates(
        valid_tables, stack_answers(candidates, forms), forms, scratch_dir
    )


def resolve_duplicate_candidates(
    valid_tables: Mapping[str, DataFrame],
    candidates: DataFrame,
    forms: Sequence[Form],
    scratch_dir: str,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Deduplicate the stacked `candidates` and return the form tables and the rejected rows.

    Rows whose key is unique after deduplication are appended to their form table. The rest are
    rejected.
    """
    key_columns = [FORM, *get_form_key_columns(candidates.columns)]
    rows = materialize(candidates.drop("names").distinct(), f"{scratch_dir}/suspects")
    conflicting_keys = rows.groupBy(*key_columns).count().filter("count > 1")
    # Sorting by form lets each form's scan skip the data pages of other forms.
    rows = join_by_key(rows, conflicting_keys, key_columns).sortWithinPartitions(FORM)
    rows = materialize(rows, f"{scratch_dir}/settled")
    accepted = rows.filter("count IS NULL")
    tables = {
        form.name: valid_tables[form.name].unionByName(unstack_form(accepted, form))
        for form in forms
    }
    columns_by_form = F.map_from_arrays(
        string_array_literal(form.name for form in forms),
        F.array(*(string_array_literal(sorted(form.columns)) for form in forms)),
    )
    rejected = rows.filter("count > 1").withColumn(
        "names", columns_by_form[F.col(FORM)]
    )
    return tables, _with_reason(rejected, REPEATED_KEY)


def stack_conflicting_rows(quarantine: DataFrame) -> DataFrame:
    """Convert the quarantined rows excluded from the form tables back to stacked format."""
    return quarantine.filter(F.col("reason") != REPEATED_RECORD).select(
        FORM,
        *get_id_columns(quarantine.columns),
        F.map_keys("answers").alias("names"),
        F.map_values("answers").alias("answers"),
    )


def find_duplicate_record_rows(core_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows whose record ID is duplicated within a form, with reason `REPEATED_RECORD`.

    These rows remain in their form table but are excluded from the core table.
    """
    rows = stack_form_tables(core_tables)
    duplicate_keys = (
        rows.groupBy(FORM, RECORD).count().filter("count > 1").drop("count")
    )
    # Use a semi join: an inner join would let Spark broadcast all rows instead of the few keys.
    return _with_reason(
        join_by_key(rows, duplicate_keys, [FORM, RECORD], "left_semi"), REPEATED_RECORD
    )


def _with_reason(stacked: DataFrame, reason: str) -> DataFrame:
    return stacked.select(
        FORM,
        F.lit(reason).alias("reason"),
        *get_id_columns(stacked.columns),
        F.map_from_arrays("names", "answers").alias("answers"),
    )
