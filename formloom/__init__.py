"""Transform REDCap exports of a cohort study into analysis-ready tables with Spark."""

from formloom.errors import (
    IncompleteReleaseError,
    RepeatedKeyError,
    SnapshotConflictError,
    SnapshotNotFoundError,
    UnknownCohortError,
)
from formloom.jobs.build import audited_forms, build_snapshot, load_cohort, write_forms
from formloom.jobs.erasure import erase_records
from formloom.jobs.refresh import refresh_forms, refresh_snapshot
from formloom.plans.cohorts import Cohort
from formloom.session import start_session
from formloom.sources.releases import Release, open_release
from formloom.sources.snapshots import Snapshot, read_snapshot

__all__ = [
    "Cohort",
    "IncompleteReleaseError",
    "Release",
    "RepeatedKeyError",
    "Snapshot",
    "SnapshotConflictError",
    "SnapshotNotFoundError",
    "UnknownCohortError",
    "audited_forms",
    "build_snapshot",
    "erase_records",
    "load_cohort",
    "open_release",
    "read_snapshot",
    "refresh_forms",
    "refresh_snapshot",
    "start_session",
    "write_forms",
]
