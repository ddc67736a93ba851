"""Snapshot jobs. Each writes under the session's checkpoint directory and reads the result back."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.errors import RepeatedKeyError, SnapshotNotFoundError
from formloom.functions.cells import format_key_value_pairs
from formloom.jobs.build import build_snapshot, write_forms
from formloom.jobs.erasure import erase_records
from formloom.jobs.refresh import refresh_forms, build_refresh_report, refresh_snapshot
from formloom.names import FORM, ID_COLUMNS
from formloom.operators.forms import render_answers, stack_form_tables
from formloom.operators.history import answer_history
from formloom.operators.tables import (
    create_empty_table,
    create_local_table,
    select_columns,
)
from formloom.plans.cohorts import ADULT, PEDIATRIC, Cohort
from formloom.queries.core import CORE_COLUMNS
from formloom.queries.study import CURRENT_DT, NEXT_DT, Study
from formloom.session import run_concurrently
from formloom.sources.releases import Release
from formloom.sources.scratch import materialize, scratch_path
from formloom.sources.snapshots import Snapshot, read_snapshot

_CONSENT_WITHDRAWN = "2"


def _build_with_quarantine(
    spark: SparkSession, data_dir: str, cohort: Cohort
) -> Snapshot:
    release = Study(spark, data_dir).release(cohort)
    out_dir = scratch_path(spark, "snapshots")
    return build_snapshot(
        spark, cohort, CURRENT_DT, release, out_dir, on_repeats="quarantine"
    )


def _stored_rows(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    if not snapshot.forms:
        return create_empty_table(spark, [FORM, *ID_COLUMNS, "cells"])
    return render_answers(stack_form_tables(snapshot.forms)).drop("n_answers")


def build_adult_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the adult snapshot, quarantining conflicting rows, and return its stored core table."""
    return select_columns(
        _build_with_quarantine(spark, data_dir, ADULT).core, CORE_COLUMNS
    )


def build_pediatric_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pediatric snapshot, treating form status as an answer, and return all form rows."""
    return _stored_rows(spark, _build_with_quarantine(spark, data_dir, PEDIATRIC))


def write_adult_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one dataset per adult form, keeping duplicate keys, and return all form rows."""
    release = Study(spark, data_dir).release()
    out_dir = scratch_path(spark, "snapshots")
    return _stored_rows(spark, write_forms(release, ADULT, CURRENT_DT, out_dir))


def refuse_duplicate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forms of each adult release in order, rejecting releases with duplicate keys.

    Returns each release's publish result and the latest readable snapshot date after the attempt.
    """
    study = Study(spark, data_dir)
    out_dir = scratch_path(spark, "snapshots")
    results = []
    for dt, export_df in study.adult_releases().items():
        try:
            build_snapshot(
                spark, ADULT, dt, Release(export_df, study.dictionary()), out_dir
            )
            failures = {}
        except RepeatedKeyError as error:
            failures = error.surplus_rows
        try:
            latest_dt = read_snapshot(spark, ADULT, out_dir, complete_only=True).dt
        except SnapshotNotFoundError:
            latest_dt = None
        first_failed = next(iter(failures), None)
        results.append(
            (
                dt,
                not failures,
                len(failures),
                sum(failures.values()),
                first_failed,
                latest_dt,
            )
        )
    return create_local_table(
        spark,
        results,
        "dt string, published boolean, n_failed_forms bigint, n_surplus_rows bigint,"
        " first_failed_form string, latest_dt string",
    )


def refresh_snapshot_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the adult forms, build the next snapshot incrementally, and compare the two."""
    study = Study(spark, data_dir)
    out_dir = scratch_path(spark, "snapshots")
    changes_df = study.table("adult_increments")
    previous = write_forms(study.release(), ADULT, CURRENT_DT, out_dir)
    refreshed = refresh_forms(
        previous, changes_df, study.dictionary(), ADULT, NEXT_DT, out_dir
    )
    return build_refresh_report(previous, refreshed, changes_df)


def refresh_snapshot_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the adult snapshot, refresh it incrementally, and return the new core table."""
    study = Study(spark, data_dir)
    out_dir = scratch_path(spark, "snapshots")
    release = study.release()
    changes_df = study.table("adult_increments")
    previous = build_snapshot(
        spark, ADULT, CURRENT_DT, release, out_dir, on_repeats="quarantine"
    )
    refresh_snapshot(
        previous,
        changes_df,
        release.dictionary,
        release.event_map,
        ADULT,
        NEXT_DT,
        out_dir,
    )
    return select_columns(
        read_snapshot(spark, ADULT, out_dir, builds_only=True).core, CORE_COLUMNS
    )


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the adult snapshot and return its quarantined rows with their form and reason."""
    quarantine_df = _build_with_quarantine(spark, data_dir, ADULT).quarantine
    if quarantine_df is None:
        return create_empty_table(spark, [FORM, *ID_COLUMNS, "reason", "cells"])
    cells = format_key_value_pairs(F.map_keys("answers"), F.map_values("answers"))
    return quarantine_df.select(FORM, *ID_COLUMNS, "reason", cells.alias("cells"))


def erase_withdrawn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both adult snapshots, rewrite them without withdrawn records, and count erased rows."""
    study = Study(spark, data_dir)
    out_dir = scratch_path(spark, "snapshots")

    def build(dt: str, export_df: DataFrame) -> None:
        release = Release(export_df, study.dictionary(), study.event_map())
        build_snapshot(spark, ADULT, dt, release, out_dir, on_repeats="quarantine")

    run_concurrently(
        spark, [partial(build, *release) for release in study.adult_releases().items()]
    )
    withdrawn_df = study.export().filter(F.col("exit_reason") == _CONSENT_WITHDRAWN)
    return erase_records(out_dir, withdrawn_df, scratch_path(spark, "snapshots")).drop(
        "snapshot"
    )


def build_answer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every adult answer with its validity interval to support point-in-time queries."""
    study = Study(spark, data_dir)
    releases = {
        datetime.strptime(dt, "%Y%m%d").replace(tzinfo=timezone.utc): export_df
        for dt, export_df in study.adult_releases().items()
    }
    history_df = answer_history(releases, study.table("adult_increments"))
    return materialize(history_df, scratch_path(spark, "history"))
