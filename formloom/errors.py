"""Exceptions that callers may want to handle separately."""

from __future__ import annotations

from collections.abc import Mapping


class UnknownCohortError(ValueError):
    """The name does not match any cohort or cohort alias."""


class IncompleteReleaseError(FileNotFoundError):
    """A release is missing its export, data dictionary or event map."""


class SnapshotNotFoundError(FileNotFoundError):
    """No stored snapshot matches the cohort and date."""


class SnapshotConflictError(FileExistsError):
    """A snapshot cannot be written because it conflicts with an existing one."""


class RepeatedKeyError(ValueError):
    """One or more forms contain duplicate keys.

    `surplus_rows` maps each failing form, in data dictionary order, to its row count minus its
    distinct key count.
    """

    def __init__(self, key: str, surplus_rows: Mapping[str, int]):
        super().__init__(key, surplus_rows)
        self.key = key
        self.surplus_rows = dict(surplus_rows)

    def __str__(self) -> str:
        forms = ", ".join(
            f"{form} ({n} too many)" for form, n in self.surplus_rows.items()
        )
        return f"more than one row per {self.key} in {forms}"
