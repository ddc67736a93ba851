"""DataFrame operations on the data dictionaries and event maps of multiple releases.

`formloom.plans.forms` plans a single export, whose forms must be known before Spark reads any
rows. This module applies the same rules using joins, with the `by` column identifying the release.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formloom.functions.values import null_if_empty
from formloom.names import FORM, ID_COLUMNS, OPTION_SEPARATOR, STATUS_SUFFIX
from formloom.operators.tables import create_local_table, union_all
from formloom.plans.dictionary import NOTES

_CHECK_KINDS = ("field", "status")


def build_column_table(
    spark: SparkSession, exports: Mapping[str, DataFrame], by: str
) -> DataFrame:
    """Return one row per column of each export, with `by`, `position` and `column_name`."""
    rows = [
        (label, position, name)
        for label, export in exports.items()
        for position, name in enumerate(export.columns)
    ]
    return create_local_table(
        spark, rows, f"{by} string, position int, column_name string"
    )


def form_fields(dictionary: DataFrame) -> DataFrame:
    """Filter the data dictionary to fields that belong to a form, excluding `notes` fields."""
    return dictionary.filter(
        F.col("form_name").isNotNull() & ~F.col("field_type").eqNullSafe(NOTES)
    )


def form_columns(
    dictionary: DataFrame,
    columns: DataFrame,
    by: str,
    with_status: tuple[str, ...] = (),
) -> DataFrame:
    """List each form's columns with `by`, `form`, `column_name`, `position`, `kind` and `is_check`.

    `kind` is 'id', 'field', 'checkbox' or, for the `by` values in `with_status`, 'status'.
    `column_no` is the 1-based position in the form table. Forms with no check columns are excluded.
    """
    name = F.col("column_name")
    form = F.col("form_name").alias(FORM)
    is_id = name.isin(*ID_COLUMNS)
    fields = form_fields(dictionary).select(
        by, form, F.col("field_name").alias("owner"), F.lit(False).alias("is_status")
    )
    statuses = dictionary.filter(F.col(by).isin(*with_status)).select(
        by, form, F.concat("form_name", F.lit(STATUS_SUFFIX)), F.lit(True)
    )
    # Explode each column into its candidate field names to turn a prefix match into an equi-join.
    prefix_lengths = F.filter(
        F.sequence(F.lit(0), F.length(name)),
        lambda n: F.substring(name, n + 1, len(OPTION_SEPARATOR)).isin(
            OPTION_SEPARATOR, ""
        ),
    )
    matches = (
        columns.filter(~is_id)
        .withColumn(
            "owner", F.explode(F.transform(prefix_lengths, lambda n: F.left(name, n)))
        )
        .join(union_all([fields, statuses]), [by, "owner"])
    )
    is_exact = F.col("owner") == name
    kind = (
        F.when(F.bool_or(is_exact & ~F.col("is_status")), "field")
        .when(F.bool_or(~F.col("is_status")), "checkbox")
        .otherwise("status")
    )
    assigned = (
        matches.filter(is_exact | ~F.col("is_status"))
        .groupBy(by, FORM, "position", "column_name")
        .agg(kind.alias("kind"))
    )
    # The size of each collected list is bounded by the number of columns in one export.
    sorted_columns = F.sort_array(
        F.collect_list(F.struct("position", "column_name", "kind"))
    )
    is_check = F.col("kind").isin(*_CHECK_KINDS)
    id_columns = columns.filter(is_id).withColumn("kind", F.lit("id"))
    ids = id_columns.groupBy(by).agg(sorted_columns.alias("ids"))
    forms = assigned.groupBy(by, FORM).agg(
        sorted_columns.alias("own"), F.bool_or(is_check).alias("checked")
    )
    all_columns = F.concat(F.coalesce("ids", F.array()), "own")
    return (
        forms.filter("checked")
        .join(ids, by, "left")
        .select(by, FORM, F.posexplode(all_columns))
        .select(by, FORM, "col.*", (F.col("pos") + 1).alias("column_no"))
        .withColumn("is_check", is_check)
    )


def summarize_event_map(event_map: DataFrame, by: str) -> DataFrame:
    """Return `n_map_rows`, distinct `n_events` and `is_single_event` (exactly one row) per form."""
    return (
        event_map.filter(F.col(FORM).isNotNull())
        .groupBy(by, FORM)
        .agg(
            F.count("*").alias("n_map_rows"),
            F.count_distinct(null_if_empty("unique_event_name")).alias("n_events"),
        )
        .withColumn("is_single_event", F.col("n_map_rows") == 1)
    )


def summarize_forms(
    dictionary: DataFrame, event_map: DataFrame, planned_columns: DataFrame, by: str
) -> DataFrame:
    """Summarize each form in the data dictionary: its order, field count and role in a build.

    `planned_columns` is the output of `form_columns`. `core_no` ranks the forms that would be
    joined into the core table.
    """
    non_notes_field = F.when(
        ~F.col("field_type").eqNullSafe(NOTES), F.col("field_name")
    )
    forms = (
        dictionary.filter(F.col("form_name").isNotNull())
        .groupBy(by, F.col("form_name").alias(FORM))
        .agg(
            F.min("line_no").alias("line_no"),
            F.count_distinct(non_notes_field).alias("n_fields"),
        )
    )
    produced = planned_columns.filter("column_no = 1").select(
        by, FORM, F.lit(True).alias("is_produced")
    )
    is_core_form = F.col("is_produced") & F.col("is_single_event")
    release_window = Window.partitionBy(by)
    return (
        forms.join(produced, [by, FORM], "left")
        .join(summarize_event_map(event_map, by), [by, FORM], "left")
        .select(
            by,
            FORM,
            F.row_number().over(release_window.orderBy("line_no")).alias("form_no"),
            "n_fields",
            F.col("is_produced").isNotNull().alias("is_produced"),
            F.zeroifnull("n_map_rows").alias("n_map_rows"),
            F.when(
                is_core_form,
                F.count_if(is_core_form).over(release_window.orderBy(FORM)),
            )
            .cast("int")
            .alias("core_no"),
        )
    )
