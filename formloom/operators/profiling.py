"""Column-level data profiling for exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import quote_identifier, string_array_literal
from formloom.functions.recodes import site_code
from formloom.names import RECORD, STATUS_SUFFIX, get_data_columns
from formloom.operators.joins import join_by_key
from formloom.operators.tables import (
    create_local_table,
    melt,
    pack_scan_groups,
    union_all,
)
from formloom.plans.dictionary import Field, exported_fields, candidate_field_names


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, blank and non-empty counts and value statistics for each string column.

    Only non-null cells are aggregated, and they are a small fraction of a sparse export.
    """
    column_names = create_local_table(
        df.sparkSession, [(c,) for c in df.columns], "column_name string"
    )
    frequencies = (
        melt(df, [], df.columns, "column_name", "value", keep_blanks=True)
        .groupBy("column_name", "value")
        .count()
    )
    count = F.col("count")
    is_filled = F.col("value") != ""
    most_frequent = F.min(F.when(is_filled, F.struct((-count).alias("rank"), "value")))
    n_rows = df.select(F.count("*")).scalar()
    return (
        frequencies.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(F.when(~is_filled, count).otherwise(0)).alias("n_blank"),
            F.sum(F.when(is_filled, count).otherwise(0)).alias("n_filled"),
            F.count_if(is_filled).alias("n_distinct"),
            F.max(F.when(is_filled, F.length("value"))).alias("max_length"),
            most_frequent.alias("top"),
        )
        .select(
            "column_name",
            (n_rows - F.col("n_blank") - F.col("n_filled")).alias("n_null"),
            "n_blank",
            "n_filled",
            "n_distinct",
            "max_length",
            F.col("top.value").alias("top_value"),
            F.zeroifnull(-F.col("top.rank")).alias("top_count"),
        )
    )


def code_frequencies(export: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Build a codebook of every listed or observed code for each single-choice field.

    Returns `code_label` (null if unlisted), `n_rows`, `n_records` and the code's `share` of the
    field's answers.
    """
    choice_fields = [
        field
        for field in exported_fields(fields, export.columns)
        if field.is_single_choice
    ]
    labels = create_local_table(
        export.sparkSession,
        [
            (field.name, code, label)
            for field in choice_fields
            for code, label in field.labels.items()
        ],
        "field_name string, code string, code_label string",
    )
    answers = melt(
        export, [RECORD], [field.name for field in choice_fields], value_as="code"
    )
    counts = answers.groupBy("field_name", "code").agg(
        F.count("*").alias("n_rows"), F.count_distinct(RECORD).alias("n_records")
    )
    # Referencing both count columns gives the two uses of `counts` the same plan, so the export
    # is scanned only once.
    n_answers = F.sum(F.when(F.col("n_records") > 0, F.col("n_rows"))).alias(
        "n_answers"
    )
    totals = counts.groupBy("field_name").agg(n_answers)
    codes = counts.join(labels, ["field_name", "code"], "full").fillna(
        0, ["n_rows", "n_records"]
    )
    # Safe to broadcast: there is at most one total per export column.
    return join_by_key(codes, F.broadcast(totals), ["field_name"]).select(
        "field_name",
        "code",
        "code_label",
        "n_rows",
        "n_records",
        (F.col("n_rows") / F.col("n_answers")).alias("share"),
    )


def column_coverage(export: DataFrame) -> DataFrame:
    """Count non-empty cells (`n_cells`) and their distinct records (`n_records`) by column and site.

    Totals across all sites have a null `site`. Cells are counted per record before the shuffle,
    which then carries one row per record. This is exact, and cheaper than updating a per-column
    sketch for every row. Each record belongs to one site, so site counts sum to the overall total.
    """

    def count_cells_per_record(columns: Sequence[str]) -> DataFrame:
        counts_sql = ", ".join(
            f"count(if({quote_identifier(name)} <> '', 1, NULL))" for name in columns
        )
        counts = export.groupBy(RECORD).agg(
            F.expr(f"CAST(array({counts_sql}) AS array<bigint>) AS n")
        )
        return counts.select(site_code().alias("site"), F.posexplode_outer("n")).select(
            F.get(string_array_literal(columns), "pos").alias("column_name"),
            "site",
            F.col("col").alias("n"),
        )

    return (
        union_all(
            map(
                count_cells_per_record,
                pack_scan_groups(get_data_columns(export.columns)),
            )
        )
        .filter("n > 0")
        .groupBy("column_name", "site")
        .agg(F.sum("n").alias("n_cells"), F.count("*").alias("n_records"))
        .groupingSets([["column_name", "site"], ["column_name"]], "column_name", "site")
        .agg(F.sum("n_cells").alias("n_cells"), F.sum("n_records").alias("n_records"))
    )


def dictionary_drift(export: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Report fields and columns that are silently dropped when an export is split into forms.

    Returns `item_name`, `issue` and `n_filled`, the number of non-empty cells affected. `issue` is
    'not_exported' for a field without a column, 'not_in_dictionary' for a column without a field,
    and 'no_form' for a column whose field has no form. Only the dropped columns are read.
    """
    known_fields = {field.name for field in fields}
    fields_with_form = {field.name for field in fields if field.form is not None}
    status_columns = {
        field.form + STATUS_SUFFIX for field in fields if field.form is not None
    }
    fields_by_column = {
        name: candidate_field_names(name) & known_fields for name in export.columns
    }

    missing_fields = sorted(known_fields.difference(*fields_by_column.values()))
    unexported = [(name, "not_exported", None) for name in missing_fields]
    dropped = [
        (name, "no_form" if fields_by_column[name] else "not_in_dictionary", 0)
        for name in get_data_columns(export.columns)
        if not fields_by_column[name] & fields_with_form
        and (fields_by_column[name] or name not in status_columns)
    ]
    issues = create_local_table(
        export.sparkSession,
        unexported + dropped,
        "item_name string, issue string, n_filled bigint",
    )
    cells = melt(export, [], [name for name, _, _ in dropped], "item_name")
    return issues.join(cells.groupBy("item_name").count(), "item_name", "left").select(
        "item_name", "issue", F.coalesce("count", "n_filled").alias("n_filled")
    )
