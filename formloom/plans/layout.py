"""Storage naming conventions for releases and snapshots.

The regex patterns behave the same in Python and Spark, and must match the full name.
"""

from __future__ import annotations

import re

DEFAULT_STUDY = "STUDY"

SNAPSHOT_AREA = "DM"
MARKER = "snapshot.json"
CORE = "core"
FORM_PREFIX = "formds_list_"
DATASET_SUFFIX = ".parquet"
QUARANTINE_PATH = "quarantine/rejected_rows.parquet"
SUPERSEDED_AREA = "_superseded"

# Default workspace folders, relative to the working directory of Spark's default file system.
DEFAULT_RELEASES_DIR = "project-files"
DEFAULT_SNAPSHOTS_DIR = f"{DEFAULT_RELEASES_DIR}/{SNAPSHOT_AREA}"

DATE_PATTERN = "[0-9]{8}"


def role_patterns(study: str = DEFAULT_STUDY) -> dict[str, str]:
    """Return the file name regex for each of a release's three files, keyed by role."""
    study = re.escape(study)
    return {
        "dictionary": rf"(?s:{study}.*_DataDictionary_.*\.csv)",
        "event_map": rf"(?s:{study}.*_eventmap_.*\.csv)",
        "export": r"(?s:.*redcap_data\.tsv)",
    }


ROLES = tuple(role_patterns())
EXTENSIONS = {"dictionary": ".csv", "event_map": ".csv", "export": ".tsv"}
SEPARATORS = {"dictionary": ",", "event_map": ",", "export": "\t"}


def release_prefix(cohort_name: str, study: str = DEFAULT_STUDY) -> str:
    """Return the name prefix of a cohort's release folders."""
    return f"{study}{cohort_name.capitalize()}_Data_"


def validate_date(dt: str) -> str:
    """Return `dt` if it is in YYYYMMDD format; otherwise raise `ValueError`."""
    if not isinstance(dt, str) or not re.fullmatch(DATE_PATTERN, dt):
        raise ValueError(f"expected a date as YYYYMMDD, got {dt!r}")
    return dt


def snapshot_folder(out_dir: str, cohort_name: str, dt: str) -> str:
    """Return the snapshot output folder for a cohort and date."""
    return f"{out_dir.rstrip('/')}/{cohort_name}_{validate_date(dt)}"


def dataset_path(folder: str, stem: str) -> str:
    """Build a dataset path directly under `folder`, validating `stem` as it comes from data."""
    if re.search(r"[/\\:]", stem):
        raise ValueError(f"{stem!r} cannot be the name of a dataset")
    return f"{folder}/{stem}{DATASET_SUFFIX}"
