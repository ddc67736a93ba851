"""Write snapshots so that readers never mistake a partial write for a complete snapshot.

The marker file is written last. Replacing a snapshot deletes nothing: the old directory is archived
under `_superseded`, next to the snapshots. Only one job at a time may write a given cohort and
date.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formloom.errors import SnapshotConflictError
from formloom.plans.cohorts import Cohort, resolve_cohort
from formloom.plans.layout import (
    FORM_PREFIX,
    MARKER,
    QUARANTINE_PATH,
    SUPERSEDED_AREA,
    dataset_path,
    snapshot_folder,
)
from formloom.session import run_concurrently
from formloom.sources.snapshots import Snapshot, is_complete
from formloom.sources.storage import Storage, escape_glob_path, unique_child_path

logger = logging.getLogger(__name__)

OnWritten = Callable[[str], None]


class Draft:
    """A snapshot that is being written.

    Attributes:
        folder: The directory that datasets are written to.
        destination: The final directory of the completed snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        destination: str,
        on_written: OnWritten | None,
    ):
        self.folder = folder
        self.destination = destination
        self.spark = spark
        self._on_written = on_written
        self._schemas: dict[str, dict] = {}

    def write_forms(self, forms: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write form tables concurrently and return DataFrames backed by the written files."""
        self.write_tables({FORM_PREFIX + name: df for name, df in forms.items()})
        paths = {name: dataset_path(self.folder, FORM_PREFIX + name) for name in forms}
        return {
            name: self.spark.read.schema(df.schema).parquet(
                escape_glob_path(paths[name])
            )
            for name, df in forms.items()
        }

    def write_tables(
        self, tables: Mapping[str, DataFrame], quarantine: DataFrame | None = None
    ) -> None:
        """Write the named datasets and any quarantined rows concurrently."""
        outputs = {dataset_path(self.folder, stem): df for stem, df in tables.items()}
        if quarantine is not None:
            outputs[f"{self.folder}/{QUARANTINE_PATH}"] = quarantine
        run_concurrently(
            self.spark, [partial(self._write, *output) for output in outputs.items()]
        )
        self._schemas |= {stem: df.schema.jsonValue() for stem, df in tables.items()}

    def mark_complete(self, audited: bool) -> None:
        marker = {
            "audited": audited,
            "datasets": sorted(self._schemas),
            "schemas": self._schemas,
        }
        Storage(self.spark, self.folder).create(
            f"{self.folder}/{MARKER}", json.dumps(marker)
        )

    def _write(self, path: str, df: DataFrame) -> None:
        df.write.parquet(path)
        logger.info("wrote %s", path)
        if self._on_written:
            self._on_written(path)


@contextmanager
def draft_snapshot(
    spark: SparkSession,
    cohort: Cohort | str,
    out_dir: str,
    dt: str,
    on_written: OnWritten | None = None,
    *,
    audited: bool = False,
    replace_build: bool = False,
) -> Iterator[Draft]:
    """Yield a draft that is committed as `{out_dir}/{cohort}_{dt}` if the block succeeds.

    A first build writes directly to that directory, avoiding an extra copy on object stores. An
    existing complete snapshot, there or in `{cohort}/{dt}`, stays readable until its replacement is
    complete.

    Raises `SnapshotConflictError` before writing if a draft that is not `audited` would replace a
    full build without `replace_build`, or if a directory shared between cohorts would shadow it for
    readers.
    """
    cohort_name, out_dir = resolve_cohort(cohort).name, out_dir.rstrip("/")
    folder = snapshot_folder(out_dir, cohort_name, dt)
    storage = Storage(spark, folder)
    if storage.is_folder(f"{out_dir}/{dt}") and not storage.is_folder(
        f"{out_dir}/{cohort_name}"
    ):
        raise SnapshotConflictError(
            f"readers would get {out_dir}/{dt} instead of {folder}"
        )
    existing_paths = [
        p for p in (folder, f"{out_dir}/{cohort_name}/{dt}") if storage.exists(p)
    ]
    complete_snapshots = [
        Snapshot(spark, p, dt) for p in existing_paths if is_complete(storage, p)
    ]
    if not (audited or replace_build) and any(
        s.is_full_build for s in complete_snapshots
    ):
        raise SnapshotConflictError(
            f"{folder} would replace a full build; pass replace_build=True"
        )

    if complete_snapshots:
        with storage.temporary_folder(out_dir, "_staging") as staging_dir:
            draft = Draft(spark, f"{staging_dir}/snapshot", folder, on_written)
            yield draft
            draft.mark_complete(audited)
            with _superseding(storage, existing_paths, folder):
                storage.move(draft.folder, folder)
    else:
        with _superseding(storage, existing_paths, folder):
            draft = Draft(spark, folder, folder, on_written)
        yield draft
        draft.mark_complete(audited)


def write_snapshot(
    spark: SparkSession,
    cohort: Cohort | str,
    out_dir: str,
    dt: str,
    forms: Mapping[str, DataFrame],
    tables: Mapping[str, DataFrame] | None = None,
    *,
    replace_build: bool = False,
) -> Snapshot:
    """Write unaudited forms and other tables to `{out_dir}/{cohort}_{dt}`; see `draft_snapshot`."""
    datasets = {FORM_PREFIX + name: df for name, df in forms.items()}
    with draft_snapshot(
        spark, cohort, out_dir, dt, replace_build=replace_build
    ) as draft:
        draft.write_tables({**datasets, **(tables or {})})
    return Snapshot(spark, draft.destination, dt, was_built=True)


@contextmanager
def _superseding(
    storage: Storage, existing_paths: Sequence[str], folder: str
) -> Iterator[None]:
    """Archive the directories that `folder` replaces, and restore them on failure."""
    parent, name = folder.rsplit("/", 1)
    with ExitStack() as rollback:
        for path in existing_paths:
            archive_path = unique_child_path(f"{parent}/{SUPERSEDED_AREA}", name)
            storage.move(path, archive_path)
            rollback.callback(storage.move, archive_path, path)
            logger.info("keeping the earlier %s as %s", path, archive_path)
        yield
        rollback.pop_all()
