"""Discover and read snapshots: dated directories of Parquet datasets.

A snapshot is complete once its marker file exists. The marker also distinguishes a full build
(audited, with a core table) from a forms-only snapshot.
"""

from __future__ import annotations

import json
import logging
import re
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formloom.errors import SnapshotNotFoundError
from formloom.names import FORM, ID_COLUMNS, RECORD
from formloom.operators.tables import create_empty_table
from formloom.plans.cohorts import Cohort, resolve_cohort
from formloom.plans.layout import (
    CORE,
    DATASET_SUFFIX,
    DEFAULT_SNAPSHOTS_DIR,
    FORM_PREFIX,
    MARKER,
    QUARANTINE_PATH,
    dataset_path,
)
from formloom.sources.storage import Storage, escape_glob_path

logger = logging.getLogger(__name__)


class Snapshot:
    """A stored snapshot. Datasets are discovered by directory listing and loaded lazily.

    Attributes:
        path: The snapshot directory.
        dt: The snapshot date.
        was_built: Whether the snapshot was written by the call that returned it.
    """

    def __init__(
        self, spark: SparkSession, path: str, dt: str, *, was_built: bool = False
    ):
        self.path = path
        self.dt = dt
        self.was_built = was_built
        self._spark = spark
        self._storage = Storage(spark, path)
        self._stems = [
            entry.name.removesuffix(DATASET_SUFFIX)
            for entry in self._storage.entries(path)
            if entry.name.endswith(DATASET_SUFFIX)
        ]
        if not self._stems:
            logger.warning("the snapshot %s holds no datasets", path)

    def __repr__(self) -> str:
        return f"Snapshot({self.path!r})"

    @property
    def is_complete(self) -> bool:
        return is_complete(self._storage, self.path)

    @property
    def is_full_build(self) -> bool:
        """Whether the snapshot is complete, audited and has a core table.

        A marker without an `audited` flag is treated as audited.
        """
        return (
            self.is_complete
            and CORE in self._stems
            and self._marker.get("audited", True)
        )

    @property
    def form_names(self) -> list[str]:
        return [
            s.removeprefix(FORM_PREFIX)
            for s in self._stems
            if s.startswith(FORM_PREFIX)
        ]

    @cached_property
    def forms(self) -> dict[str, DataFrame]:
        """The form tables, keyed by form name."""
        return {name: self._open(FORM_PREFIX + name) for name in self.form_names}

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        """The non-form datasets, such as the core table, keyed by name."""
        return {s: self._open(s) for s in self._stems if not s.startswith(FORM_PREFIX)}

    @property
    def core(self) -> DataFrame:
        """The core table, with one row per person.

        A complete forms-only snapshot raises `SnapshotNotFoundError` so it is not mistaken for a
        study with no participants. An incomplete snapshot without a core returns an empty table.
        """
        if CORE not in self._stems and self.is_complete:
            raise SnapshotNotFoundError(f"{self.path} holds forms only, and no core")
        return (
            self.tables[CORE]
            if CORE in self.tables
            else create_empty_table(self._spark, [RECORD])
        )

    @property
    def quarantine(self) -> DataFrame | None:
        """The rows quarantined by the build, or None if quarantining was not enabled."""
        path = f"{self.path}/{QUARANTINE_PATH}"
        return (
            self._spark.read.parquet(escape_glob_path(path))
            if self._storage.exists(path)
            else None
        )

    def form_keys(self) -> DataFrame:
        """Read the form name and ID columns from all form tables in a single scan."""
        empty_df = create_empty_table(self._spark, [FORM, *ID_COLUMNS])
        paths = [
            escape_glob_path(dataset_path(self.path, FORM_PREFIX + n))
            for n in self.form_names
        ]
        return (
            self._spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )

    @cached_property
    def _marker(self) -> dict:
        """The parsed marker metadata. Empty if the marker is missing or another tool wrote it."""
        if not self.is_complete:
            return {}
        try:
            metadata = json.loads("".join(self._storage.lines(f"{self.path}/{MARKER}")))
            schemas = {
                stem: StructType.fromJson(x)
                for stem, x in dict(metadata["schemas"]).items()
            }
            return metadata | {"schemas": schemas}
        except (ValueError, KeyError, TypeError):
            logger.info(
                "the marker of %s notes no schemas; reading them from the files",
                self.path,
            )
            return {}

    def _open(self, stem: str) -> DataFrame:
        """Load a dataset, using the marker's schema if present to skip a schema inference job."""
        path = escape_glob_path(dataset_path(self.path, stem))
        return self._spark.read.load(
            path, "parquet", self._marker.get("schemas", {}).get(stem)
        )


class _SnapshotCandidate(NamedTuple):
    dt: str
    is_preferred_layout: bool
    path: str


def read_snapshot(
    spark: SparkSession,
    cohort: Cohort | str,
    out_dir: str = DEFAULT_SNAPSHOTS_DIR,
    dt: str | None = None,
    *,
    complete_only: bool = False,
    builds_only: bool = False,
) -> Snapshot:
    """Read a cohort's snapshot for `dt`, or the latest one if no date is given.

    Supported layouts, in order of precedence for a given date, are `{cohort}/{dt}`, `{dt}` (only if
    there is no cohort directory) and `{cohort}_{dt}`. `complete_only` skips directories without a
    marker, and `builds_only` skips everything except full builds.
    """
    cohort_name = resolve_cohort(cohort).name
    storage = Storage(spark, out_dir)
    subdirs = [entry for entry in storage.entries(out_dir) if entry.is_folder]
    date_entries = next(
        (storage.entries(e.path) for e in subdirs if e.name == cohort_name), subdirs
    )
    candidates = [
        _SnapshotCandidate(match[1], not prefix, entry.path)
        for prefix, entries in (
            ("", date_entries),
            (f"{re.escape(cohort_name)}_", subdirs),
        )
        for entry in entries
        if entry.is_folder and (match := re.fullmatch(f"{prefix}([0-9]+)", entry.name))
    ]
    for match in sorted(candidates, reverse=True):
        if dt in (None, match.dt) and (
            not complete_only or is_complete(storage, match.path)
        ):
            snapshot = Snapshot(spark, match.path, match.dt)
            if not builds_only or snapshot.is_full_build:
                return snapshot
    raise SnapshotNotFoundError(
        f"{out_dir} has no {cohort_name} snapshot for {dt or 'any date'}"
    )


def is_complete(storage: Storage, snapshot_dir: str) -> bool:
    """Return whether a snapshot directory contains a non-empty marker file."""
    return storage.size(f"{snapshot_dir}/{MARKER}") > 0
