"""Build a snapshot incrementally by applying changes to the last one, without reading the export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.jobs.build import select_core_forms, write_build
from formloom.names import FORM, ID_COLUMNS, get_form_key_columns, get_id_columns
from formloom.operators.changes import apply_changes, is_delete, latest_changes
from formloom.operators.forms import (
    get_answer_columns,
    stack_answers,
    stack_form_tables,
)
from formloom.operators.joins import BloomFilter, join_by_key, join_strategy, key_hash
from formloom.operators.quarantine import (
    stack_conflicting_rows,
    resolve_duplicate_candidates,
)
from formloom.operators.tables import create_local_table, select_columns, union_all
from formloom.plans.cohorts import Cohort, resolve_cohort
from formloom.plans.dictionary import read_fields
from formloom.plans.forms import plan_forms
from formloom.sources.scratch import materialize, scratch_folder, scratch_path
from formloom.sources.snapshots import Snapshot
from formloom.sources.writing import draft_snapshot, write_snapshot


def refresh_snapshot(
    earlier: Snapshot,
    changes: DataFrame,
    dictionary: DataFrame,
    event_map: DataFrame | None,
    cohort: Cohort | str,
    dt: str,
    out_dir: str,
) -> Snapshot:
    """Apply `changes` to the full build `earlier` and write the result as the full build for `dt`.

    The form, core and quarantine tables match a build of the merged export in quarantine mode.
    Only quarantined rows and rows that match a Bloom filter of the changed keys are shuffled and
    revalidated. Raises `ValueError` if `earlier` is not a full build, or if the data dictionary
    now yields different forms or columns.
    """
    spark = changes.sparkSession
    cohort = resolve_cohort(cohort)
    forms = plan_forms(read_fields(dictionary), changes.columns, cohort)
    stored_columns = {
        name: set(get_answer_columns(df)) for name, df in earlier.forms.items()
    }
    if not (
        earlier.is_full_build
        and forms
        and stored_columns == {f.name: set(f.columns) for f in forms}
    ):
        raise ValueError(
            f"{earlier.path} is not a full build of the forms that the changes have"
        )
    forms_in_core = select_core_forms(cohort, forms, event_map)
    id_columns = get_id_columns(changes.columns)
    key_columns = get_form_key_columns(changes.columns)

    with scratch_folder(spark, "refresh") as scratch_dir:
        latest_df = materialize(latest_changes(changes), f"{scratch_dir}/latest")
        changed_keys_df = latest_df.select(*id_columns)
        changed_keys_df = changed_keys_df.hint(join_strategy(changed_keys_df))
        # False positives are harmless: their keys are unique, so the rows stay in their forms.
        bloom_filter = BloomFilter(
            latest_df.select(key_hash(key_columns)), key_columns, f"{scratch_dir}/sieve"
        )
        unchanged_rows = {
            name: bloom_filter.divide(df)[1] for name, df in earlier.forms.items()
        }
        existing_df = stack_form_tables(
            {name: bloom_filter.divide(df)[0] for name, df in earlier.forms.items()}
        )
        if (quarantine_df := earlier.quarantine) is not None:
            existing_df = existing_df.unionByName(stack_conflicting_rows(quarantine_df))
        candidates_df = join_by_key(
            existing_df, changed_keys_df, id_columns, "left_anti"
        ).unionByName(stack_answers(latest_df.filter(~is_delete()), forms))
        tables, rejected_df = resolve_duplicate_candidates(
            unchanged_rows, candidates_df, forms, scratch_dir
        )
        with draft_snapshot(spark, cohort, out_dir, dt, audited=True) as draft:
            write_build(draft, cohort, tables, forms_in_core, rejected_df)
    return Snapshot(spark, draft.destination, dt, was_built=True)


def refresh_forms(
    earlier: Snapshot,
    changes: DataFrame,
    dictionary: DataFrame,
    cohort: Cohort | str,
    dt: str,
    out_dir: str,
) -> Snapshot:
    """Apply `changes` to the forms in `earlier` and write the result as the snapshot for `dt`.

    Equivalent to `write_forms` on the merged export: the result is unaudited and has no core table.
    """
    spark = changes.sparkSession
    cohort = resolve_cohort(cohort)
    forms = plan_forms(read_fields(dictionary), changes.columns, cohort)
    with scratch_folder(spark, "refresh") as scratch_dir:
        latest_df = materialize(latest_changes(changes), f"{scratch_dir}/latest")
        refreshed_tables = apply_changes(earlier.forms, latest_df, forms)
        return write_snapshot(spark, cohort, out_dir, dt, refreshed_tables)


def build_refresh_report(
    earlier: Snapshot, later: Snapshot, changes: DataFrame
) -> DataFrame:
    """Report row counts (`n_before`, `n_after`), `n_keys_added` and `n_keys_removed` per form.

    Only keys in `changes` can be added or removed, so other rows are counted but not compared.
    """
    is_after = F.col("is_after")
    keys_df = union_all(
        snapshot.form_keys().withColumn("is_after", F.lit(snapshot is later))
        for snapshot in (earlier, later)
    )
    row_counts_df = keys_df.groupBy(FORM).agg(
        F.count_if(~is_after).alias("n_before"), F.count_if(is_after).alias("n_after")
    )
    changed_keys_df = select_columns(changes, ID_COLUMNS)
    path = scratch_path(changes.sparkSession, "changed-keys")
    candidates_df, _ = BloomFilter(
        changed_keys_df.select(key_hash(ID_COLUMNS)), ID_COLUMNS, path
    ).divide(keys_df)
    changed_keys_df = changed_keys_df.distinct().hint(join_strategy(changed_keys_df))
    key_diff_df = (
        join_by_key(candidates_df, changed_keys_df, ID_COLUMNS, "left_semi")
        .groupBy(FORM, *ID_COLUMNS)
        .agg(
            F.bool_and(is_after).alias("added"), F.bool_and(~is_after).alias("removed")
        )
        .groupBy(FORM)
        .agg(
            *(F.count_if(name).alias(f"n_keys_{name}") for name in ("added", "removed"))
        )
    )
    forms_df = create_local_table(
        changes.sparkSession, [(name,) for name in later.form_names], f"{FORM} string"
    )
    return (
        forms_df.join(row_counts_df, FORM, "left")
        .join(key_diff_df, FORM, "left")
        .fillna(0)
    )
