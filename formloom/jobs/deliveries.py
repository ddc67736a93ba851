"""Process many small releases from raw file text into audited forms in a single job.

Each release has its own data dictionary and schema, so its forms are planned with joins and its
answers are stored as maps.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import string_array_literal
from formloom.functions.delimited import get_cell_by_name, first_record, split_cells
from formloom.functions.headers import is_api_header
from formloom.functions.values import null_if_empty
from formloom.names import FORM, ID_COLUMNS, get_form_key_columns
from formloom.operators.file_texts import chunk_files, chunk_rows, parse_files
from formloom.operators.joins import join_by_key
from formloom.operators.keys import count_keys
from formloom.operators.lake import delivery_path, has_role
from formloom.operators.metadata import form_columns
from formloom.plans.layout import DEFAULT_STUDY, ROLES, SEPARATORS, dataset_path
from formloom.session import run_concurrently
from formloom.sources.scratch import materialize, scratch_folder

RELEASE = "release_path"

# Data dictionary columns required to split an export, mapped from API name to label.
_DICTIONARY_LABELS = {
    "field_name": "Variable / Field Name",
    "form_name": "Form Name",
    "field_type": "Field Type",
}


class Deliveries(NamedTuple):
    """The datasets written by `split_deliveries`.

    Attributes:
        audit: `n_rows`, `n_keys` and `passed` for each release and form.
        forms: Rows from releases whose forms all passed the audit, with an `answers` map.
        skipped: All other releases, with the `reason` each was skipped.
    """

    audit: DataFrame
    forms: DataFrame
    skipped: DataFrame


def split_deliveries(
    files_df: DataFrame, out_dir: str, study: str = DEFAULT_STUDY
) -> Deliveries:
    """Split and audit every release in `files_df` (`file_path`, `file_text`) into a new `out_dir`.

    A release is identified by the first two path segments. If a role has multiple files, the one
    whose path sorts first is used.
    """
    spark = files_df.sparkSession
    with scratch_folder(spark, "deliveries") as scratch_dir:
        releases_df = materialize(
            _validate_releases(files_df, study), f"{scratch_dir}/releases"
        )
        valid_releases_df = releases_df.filter("reason IS NULL")
        plans_df = materialize(
            _plan_forms(files_df, valid_releases_df), f"{scratch_dir}/plans"
        )
        rows_df = materialize(
            _extract_form_rows(files_df.join(plans_df, "file_path")),
            f"{scratch_dir}/rows",
        )
        planned_forms_df = plans_df.select(
            RELEASE, F.explode(f"forms.{FORM}").alias(FORM)
        )
        audit_df = count_keys(
            rows_df, planned_forms_df, get_form_key_columns(ID_COLUMNS)
        )
        audit_df = materialize(audit_df, dataset_path(out_dir, "audit"))

        failure_reason = F.concat(F.lit("repeated keys in "), F.min(FORM))
        failed_df = audit_df.filter("NOT passed").groupBy(RELEASE).agg(failure_reason)
        outputs = {
            "forms": join_by_key(
                rows_df, failed_df.select(RELEASE), [RELEASE], "left_anti"
            ),
            "skipped": releases_df.filter("reason IS NOT NULL")
            .select(RELEASE, "reason")
            .union(failed_df),
        }
        writes = [
            partial(materialize, df, dataset_path(out_dir, name))
            for name, df in outputs.items()
        ]
        return Deliveries(audit_df, *run_concurrently(spark, writes))


def _validate_releases(files_df: DataFrame, study: str) -> DataFrame:
    """Return one row per release with each role's `file_path` and `header` and any skip `reason`."""
    role_aggs = []
    for role, separator in SEPARATORS.items():
        header = split_cells(first_record("file_text", separator), separator).alias(
            "header"
        )
        role_file = F.when(has_role(role, study), F.struct("file_path", header))
        role_aggs.append(F.min(role_file).alias(role))
    missing_roles = F.concat_ws(
        ", ", *(F.when(F.col(role).isNull(), role) for role in ROLES)
    )
    header = F.col("dictionary.header")
    missing_columns = F.array_join(
        F.array_except(_dictionary_column_names(header), header), ", "
    )
    reason = F.when(
        missing_roles != "", F.concat(F.lit("no file for: "), missing_roles)
    ).when(
        missing_columns != "",
        F.concat(F.lit("the dictionary lacks: "), missing_columns),
    )
    return (
        files_df.withColumn(RELEASE, delivery_path())
        .filter(F.col(RELEASE).isNotNull())
        .groupBy(RELEASE)
        .agg(*role_aggs)
        .withColumn("reason", reason)
    )


def _dictionary_column_names(header: Column) -> Column:
    """Return the required data dictionary column names in the same style as `header`."""
    api_names = string_array_literal(_DICTIONARY_LABELS)
    labels = string_array_literal(_DICTIONARY_LABELS.values())
    return F.when(is_api_header(header), api_names).otherwise(labels)


def _plan_forms(files_df: DataFrame, releases_df: DataFrame) -> DataFrame:
    """Return each release's export `file_path` and its `forms` with their column positions."""
    dictionaries_df = files_df.join(
        releases_df.select(RELEASE, "dictionary.file_path"), "file_path"
    )
    column_names = _dictionary_column_names(F.col("header"))
    required_columns = (
        null_if_empty(get_cell_by_name("header", "cells", column_names[i])).alias(name)
        for i, name in enumerate(_DICTIONARY_LABELS)
    )
    fields_df = parse_files(dictionaries_df, SEPARATORS["dictionary"]).filter(
        "is_valid"
    )
    headers = F.posexplode("export.header").alias("position", "column_name")
    position = F.col("position")
    forms_df = (
        form_columns(
            fields_df.select(RELEASE, *required_columns),
            releases_df.select(RELEASE, headers),
            RELEASE,
        )
        .filter(F.col("kind") != "id")
        .groupBy(RELEASE, FORM)
        .agg(
            F.sort_array(F.collect_list(position)).alias("positions"),
            F.collect_list(F.when(F.col("is_check"), position)).alias("checks"),
        )
        .groupBy(RELEASE)
        .agg(F.collect_list(F.struct(FORM, "positions", "checks")).alias("forms"))
    )
    return releases_df.select(RELEASE, "export.file_path").join(forms_df, RELEASE)


def _extract_form_rows(planned_exports_df: DataFrame) -> DataFrame:
    """Explode each export row into one row per populated form, using the plan in each chunk."""
    separator = SEPARATORS["export"]
    header, cells = F.col("header"), F.col("cells")
    rows_df = chunk_rows(chunk_files(planned_exports_df, separator), separator).filter(
        "is_valid"
    )
    # Duplicate header names would produce duplicate map keys, so use only the first occurrence.
    non_empty_positions = F.filter(
        "positions",
        lambda i: (cells[i] != "") & (F.array_position(header, header[i]) == i + 1),
    )
    return (
        rows_df.select(RELEASE, header, cells, F.inline("forms"))
        .filter(F.exists("checks", lambda i: cells[i] != ""))
        .select(
            RELEASE,
            FORM,
            *(
                null_if_empty(get_cell_by_name(header, cells, name)).alias(name)
                for name in ID_COLUMNS
            ),
            F.map_from_entries(
                F.transform(
                    non_empty_positions, lambda i: F.struct(header[i], cells[i])
                )
            ).alias("answers"),
        )
    )
