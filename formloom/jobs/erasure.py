"""Rewrite stored snapshots to exclude participants who have withdrawn from the study."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.errors import SnapshotConflictError, SnapshotNotFoundError
from formloom.names import FORM, RECORD
from formloom.operators.joins import join_by_key, join_strategy
from formloom.operators.tables import create_local_table, union_all
from formloom.plans.layout import FORM_PREFIX
from formloom.sources.scratch import materialize, scratch_folder, scratch_path
from formloom.sources.snapshots import Snapshot, is_complete
from formloom.sources.storage import Storage
from formloom.sources.writing import Draft

logger = logging.getLogger(__name__)


def erase_records(out_dir: str, withdrawn: DataFrame, new_out_dir: str) -> DataFrame:
    """Copy all completed snapshots in `out_dir` to `new_out_dir`, excluding withdrawn `record_id`s.

    The records are removed from form, core, quarantine and other tables; all other rows are
    unchanged. Superseded and incomplete snapshots are not copied, so the new directory contains no
    erased rows. `out_dir` is not modified: to complete the erasure, point readers to the new
    directory and delete the old one.

    Returns `n_erased` and the remaining `n_rows` and `n_records` per `snapshot`, `dt` and `form`.
    """
    spark = withdrawn.sparkSession
    out_dir, new_out_dir = out_dir.rstrip("/"), new_out_dir.rstrip("/")
    if Storage(spark, new_out_dir).entries(new_out_dir):
        raise SnapshotConflictError(f"{new_out_dir} is not empty")
    snapshots = {
        source.path.removeprefix(f"{out_dir}/"): source
        for source in _find_completed_snapshots(spark, out_dir)
    }
    if not snapshots:
        raise SnapshotNotFoundError(f"{out_dir} holds no finished snapshot")

    with scratch_folder(spark, "erasure") as scratch_dir:
        record_ids_df = materialize(
            withdrawn.select(RECORD).dropna().distinct(), f"{scratch_dir}/records"
        )
        record_ids_df = record_ids_df.hint(join_strategy(record_ids_df))
        reports = [
            _count_erased_rows(
                source,
                _rewrite_snapshot(source, record_ids_df, f"{new_out_dir}/{name}"),
                name,
            )
            for name, source in snapshots.items()
        ]
    # Materialize the report so it remains readable after the old directory is deleted.
    return materialize(union_all(reports), scratch_path(spark, "erasure-report"))


def _find_completed_snapshots(spark: SparkSession, out_dir: str) -> Iterator[Snapshot]:
    """Yield the completed snapshots of all cohorts, in any of the three directory layouts."""
    storage = Storage(spark, out_dir)
    top_level = [
        entry for entry in storage.entries(out_dir) if entry.name[0] not in "._"
    ]
    for entry in [
        *top_level,
        *(child for parent in top_level for child in storage.entries(parent.path)),
    ]:
        if entry.is_folder and (
            date_match := re.fullmatch("(?:.+_)?([0-9]+)", entry.name)
        ):
            if is_complete(storage, entry.path):
                yield Snapshot(spark, entry.path, date_match[1])
            else:
                logger.warning("%s has no marker, and is not carried over", entry.path)


def _rewrite_snapshot(
    source: Snapshot, record_ids_df: DataFrame, target_dir: str
) -> Snapshot:
    def drop_withdrawn(df: DataFrame | None) -> DataFrame | None:
        return (
            None
            if df is None
            else join_by_key(df, record_ids_df, [RECORD], "left_anti")
        )

    datasets = {
        FORM_PREFIX + name: df for name, df in source.forms.items()
    } | source.tables
    draft = Draft(record_ids_df.sparkSession, target_dir, target_dir, on_written=None)
    draft.write_tables(
        {name: drop_withdrawn(df) for name, df in datasets.items()},
        drop_withdrawn(source.quarantine),
    )
    draft.mark_complete(audited=source.is_full_build)
    return Snapshot(record_ids_df.sparkSession, target_dir, source.dt, was_built=True)


def _count_erased_rows(
    source: Snapshot, target: Snapshot, snapshot_name: str
) -> DataFrame:
    before_df = source.form_keys().groupBy(FORM).count()
    after_df = (
        target.form_keys()
        .groupBy(FORM)
        .agg(F.count("*").alias("n_rows"), F.count_distinct(RECORD).alias("n_records"))
    )
    rows = [(snapshot_name, source.dt, form) for form in source.form_names]
    forms_df = create_local_table(
        before_df.sparkSession, rows, f"snapshot string, dt string, {FORM} string"
    )
    counts_df = (
        forms_df.join(before_df, FORM, "left").join(after_df, FORM, "left").fillna(0)
    )
    return counts_df.selectExpr(
        *forms_df.columns, "count - n_rows AS n_erased", "n_rows", "n_records"
    )
