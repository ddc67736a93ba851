"""Build a snapshot from a release, or reuse an existing snapshot."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from formloom.errors import SnapshotNotFoundError
from formloom.names import RECORD
from formloom.operators.core import DERIVED_COLUMNS, core_forms, core_from_tables
from formloom.operators.forms import split_forms
from formloom.operators.keys import require_unique_keys
from formloom.operators.quarantine import (
    find_duplicate_record_rows,
    quarantine_conflicts,
)
from formloom.operators.tables import blanks_to_null, create_empty_table, select_columns
from formloom.plans.cohorts import Cohort, resolve_cohort
from formloom.plans.forms import Form, used_columns
from formloom.plans.layout import (
    CORE,
    DEFAULT_RELEASES_DIR,
    DEFAULT_SNAPSHOTS_DIR,
    DEFAULT_STUDY,
    validate_date,
)
from formloom.sources.releases import Release, open_release
from formloom.sources.scratch import materialize, scratch_folder, scratch_path
from formloom.sources.snapshots import Snapshot, read_snapshot
from formloom.sources.writing import Draft, OnWritten, draft_snapshot, write_snapshot

logger = logging.getLogger(__name__)

OnRepeats = Literal["fail", "quarantine"]


def load_cohort(
    spark: SparkSession,
    cohort: Cohort | str,
    dt: str,
    release: Release | str = DEFAULT_RELEASES_DIR,
    out_dir: str = DEFAULT_SNAPSHOTS_DIR,
    *,
    recompile: bool = False,
    on_repeats: OnRepeats = "fail",
    study: str = DEFAULT_STUDY,
    on_written: OnWritten | None = None,
) -> Snapshot:
    """Load a cohort's snapshot for `dt`, building it if no full build exists or `recompile` is set.

    Reusing a snapshot does not read the release or write anything. Incomplete and forms-only
    snapshots are not reused. See `build_snapshot` for the other arguments.
    """
    if not recompile:
        try:
            return read_snapshot(
                spark, cohort, out_dir, validate_date(dt), builds_only=True
            )
        except SnapshotNotFoundError as error:
            logger.info("%s; building it", error)
    options = {"on_repeats": on_repeats, "study": study, "on_written": on_written}
    return build_snapshot(spark, cohort, dt, release, out_dir, **options)


def build_snapshot(
    spark: SparkSession,
    cohort: Cohort | str,
    dt: str,
    release: Release | str = DEFAULT_RELEASES_DIR,
    out_dir: str = DEFAULT_SNAPSHOTS_DIR,
    *,
    on_repeats: OnRepeats = "fail",
    study: str = DEFAULT_STUDY,
    on_written: OnWritten | None = None,
) -> Snapshot:
    """Build `{out_dir}/{cohort}_{dt}` with one dataset per form plus the core table.

    The release is opened and audited before `out_dir` is modified, so an invalid release never
    overwrites a valid snapshot.

    Args:
        cohort: A cohort, or its case-insensitive name or alias.
        dt: The snapshot date, as YYYYMMDD.
        release: The parent directory of the release folders, or a `Release` of tables.
        on_repeats: How to handle duplicate keys in a form or duplicate records in a core form.
            'fail' raises `RepeatedKeyError`. 'quarantine' deduplicates identical rows and
            quarantines conflicting ones.
        study: The prefix of the release's folder and file names.
        on_written: Progress callback, called with the path of each dataset after it is written.
            If it raises, the build is aborted.
    """
    cohort = resolve_cohort(cohort)
    validate_date(dt)
    if on_repeats not in ("fail", "quarantine"):
        raise ValueError(
            f"on_repeats must be 'fail' or 'quarantine', not {on_repeats!r}"
        )
    if not isinstance(release, Release):
        release = open_release(spark, cohort, dt, release, study=study)

    forms = release.plan_forms(cohort) if cohort.has_forms else []
    forms_in_core = select_core_forms(cohort, forms, release.event_map)

    with scratch_folder(spark, "build") as scratch_dir:
        export_df = _stage_export_as_parquet(release, forms, scratch_dir)
        if on_repeats == "quarantine" and forms:
            tables, rejected_df = quarantine_conflicts(export_df, forms, scratch_dir)
        else:
            require_unique_keys(export_df, forms)
            require_unique_keys(export_df, forms_in_core, [RECORD])
            tables = {
                name: blanks_to_null(df)
                for name, df in split_forms(export_df, forms).items()
            }
            rejected_df = None

        with draft_snapshot(
            spark, cohort, out_dir, dt, on_written, audited=True
        ) as draft:
            write_build(draft, cohort, tables, forms_in_core, rejected_df)
    return Snapshot(spark, draft.destination, dt, was_built=True)


def select_core_forms(
    cohort: Cohort, forms: Sequence[Form], event_map: DataFrame | None
) -> list[Form]:
    """Return the cohort's core forms, or [] if it has a placeholder core or no event map."""
    has_core = cohort.placeholder_core is None and event_map is not None
    return core_forms(forms, event_map, cohort.spine) if has_core else []


def write_build(
    draft: Draft,
    cohort: Cohort,
    tables: Mapping[str, DataFrame],
    forms_in_core: Sequence[Form],
    rejected_df: DataFrame | None,
) -> None:
    """Write the audited form tables, then the derived core table and any quarantined rows."""
    stored_tables = draft.write_forms(tables)
    if forms_in_core:
        core_df = core_from_tables(stored_tables, forms_in_core)
    else:
        core_df = create_empty_table(
            draft.spark, cohort.placeholder_core or [RECORD, *DERIVED_COLUMNS]
        )
    if forms_in_core and rejected_df is not None:
        core_tables = {form.name: stored_tables[form.name] for form in forms_in_core}
        rejected_df = rejected_df.unionByName(find_duplicate_record_rows(core_tables))
    draft.write_tables({CORE: core_df}, quarantine=rejected_df)


def audited_forms(release: Release, cohort: Cohort | str) -> dict[str, DataFrame]:
    """Return a release's form tables without writing a snapshot.

    A text export is parsed once and staged in the scratch folder, which the returned tables
    continue to read from. Raises `RepeatedKeyError` on duplicate keys.
    """
    forms = release.plan_forms(cohort)
    export_df = _stage_export_as_parquet(
        release, forms, scratch_path(release.export.sparkSession, "forms")
    )
    require_unique_keys(export_df, forms)
    return split_forms(export_df, forms)


def write_forms(
    release: Release,
    cohort: Cohort | str,
    dt: str,
    out_dir: str,
    *,
    replace_build: bool = False,
) -> Snapshot:
    """Write a snapshot of the forms as exported, with no audit, deduplication or core table.

    An existing full build for the same date is overwritten only if `replace_build` is set.
    """
    spark = release.export.sparkSession
    forms = release.plan_forms(cohort)
    with scratch_folder(spark, "split") as scratch_dir:
        tables = split_forms(
            _stage_export_as_parquet(release, forms, scratch_dir), forms
        )
        return write_snapshot(
            spark, cohort, out_dir, dt, tables, replace_build=replace_build
        )


def _stage_export_as_parquet(
    release: Release, forms: Sequence[Form], scratch_dir: str
) -> DataFrame:
    """Parse a text export once and stage it as Parquet so each form reads only its own columns."""
    if not (release.is_text and forms):
        return release.export
    pruned_df = select_columns(
        release.export, used_columns(forms, release.export.columns)
    )
    return materialize(pruned_df, f"{scratch_dir}/export")
