"""Find and open a release: one delivery of an export, a data dictionary and an event map."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from formloom.errors import IncompleteReleaseError
from formloom.plans.cohorts import COHORTS, Cohort, resolve_cohort
from formloom.plans.dictionary import normalize_dictionary, read_fields
from formloom.plans.forms import Form, plan_forms
from formloom.plans.layout import (
    DATASET_SUFFIX,
    DEFAULT_RELEASES_DIR,
    DEFAULT_STUDY,
    ROLES,
    SEPARATORS,
    release_prefix,
    role_patterns,
)
from formloom.session import run_concurrently
from formloom.sources.delimited import read_delimited, read_in_order
from formloom.sources.storage import Storage

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """The three inputs of a build. Construct directly to build from DataFrames instead of files.

    Attributes:
        export: Wide table of answers, with string columns only.
        dictionary: One row per field, with API or dotted headers.
        event_map: One row per form due at an event. If None, no form is joined to the core table.
        is_text: Whether each scan of the export parses text, in which case a build should stage it.
    """

    export: DataFrame
    dictionary: DataFrame
    event_map: DataFrame | None = None
    is_text: bool = False

    def plan_forms(self, cohort: Cohort | str) -> list[Form]:
        """Plan how this release's export is split into forms under the cohort's rules."""
        return plan_forms(
            read_fields(self.dictionary), self.export.columns, resolve_cohort(cohort)
        )


def open_release(
    spark: SparkSession,
    cohort: Cohort | str,
    dt: str,
    base_dir: str = DEFAULT_RELEASES_DIR,
    *,
    study: str = DEFAULT_STUDY,
) -> Release:
    """Open a cohort's release for a date (YYYYMMDD). All columns are read as strings."""
    release_dir = find_release(spark, cohort, dt, base_dir, study=study)
    files = find_release_files(spark, cohort, release_dir, study=study)
    readers = [
        lambda: read_delimited(spark, files["export"], SEPARATORS["export"]),
        lambda: normalize_dictionary(read_in_order(spark, files["dictionary"])),
        lambda: read_in_order(spark, files["event_map"]),
    ]
    return Release(*run_concurrently(spark, readers), is_text=True)


def find_release(
    spark: SparkSession,
    cohort: Cohort | str,
    dt: str,
    base_dir: str,
    *,
    study: str = DEFAULT_STUDY,
) -> str:
    """Return the lexicographically last release directory for the month of `dt`.

    Falls back to the last one overall with a warning, or to `base_dir` if there are none.
    """
    prefix = release_prefix(resolve_cohort(cohort).name, study)
    entries = Storage(spark, base_dir).entries(base_dir)
    release_dirs = [
        entry for entry in entries if entry.is_folder and entry.name.startswith(prefix)
    ]
    if not release_dirs:
        return base_dir
    month_re = re.compile(rf"{re.escape(dt[:4])}\.?{re.escape(dt[4:6])}")
    selected = max(
        release_dirs, key=lambda entry: (bool(month_re.search(entry.name)), entry.name)
    )
    if not month_re.search(selected.name):
        logger.warning("no release for the month of %s; using %s", dt, selected.path)
    return selected.path


def find_release_files(
    spark: SparkSession,
    cohort: Cohort | str,
    release_dir: str,
    *,
    study: str = DEFAULT_STUDY,
) -> dict[str, str]:
    """Recursively find each role's file, taking the lexicographically first path if several match.

    A matching directory is treated as one multipart file. Other cohorts' release directories are
    skipped, so a cohort without a release is never built from another cohort's data.
    """
    storage = Storage(spark, release_dir)
    patterns = role_patterns(study)
    target = resolve_cohort(cohort)
    other_prefixes = tuple(
        release_prefix(c.name, study) for c in COHORTS if c.name != target.name
    )

    def iter_matches(parent: str) -> Iterator[tuple[str, str]]:
        for entry in storage.entries(parent):
            if entry.name.startswith((".", *other_prefixes)) or entry.name.endswith(
                DATASET_SUFFIX
            ):
                continue
            roles = [role for role in ROLES if re.fullmatch(patterns[role], entry.name)]
            yield from ((role, entry.path) for role in roles)
            if entry.is_folder and not roles:
                yield from iter_matches(entry.path)

    files: dict[str, str] = {}
    for role, path in sorted(iter_matches(release_dir)):
        if files.setdefault(role, path) != path:
            logger.warning(
                "ignoring a second %s, %s, in favour of %s", role, path, files[role]
            )
    if missing := [role for role in ROLES if role not in files]:
        raise IncompleteReleaseError(
            f"{release_dir} has no file for: {', '.join(missing)}"
        )
    return files
