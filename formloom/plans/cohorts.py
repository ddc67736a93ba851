"""Study cohorts and their build configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from formloom.errors import UnknownCohortError
from formloom.names import BASELINE, EVENT, RECORD


@dataclass(frozen=True)
class Cohort:
    """Configuration for building a snapshot from a cohort's release.

    Attributes:
        name: The lower-case name used in snapshot folders.
        aliases: Other names that callers may use.
        has_forms: Whether the export is split into forms.
        status_is_answer: Whether `{form}_complete` is included in its form and is sufficient on
            its own to retain a row.
        form_events: The allowed events by form name, for forms restricted to specific events.
        spine: The form that supplies the core table's records. Defaults to the first core form
            by name.
        placeholder_core: If set, the core table is written with these columns and no rows.
    """

    name: str
    aliases: tuple[str, ...] = ()
    has_forms: bool = True
    status_is_answer: bool = False
    form_events: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"covid_treatment": (BASELINE,)}
    )
    spine: str | None = None
    placeholder_core: tuple[str, ...] | None = None


ADULT = Cohort("adult")
PEDIATRIC = Cohort(
    "pediatric", ("ped",), status_is_answer=True, placeholder_core=(RECORD, EVENT)
)
CONGENITAL = Cohort(
    "congenital", ("cong",), has_forms=False, placeholder_core=(RECORD,)
)
PREGNANCY = Cohort("pregnancy", has_forms=False, placeholder_core=(RECORD,))

COHORTS = (ADULT, PEDIATRIC, CONGENITAL, PREGNANCY)
COHORT_BY_ALIAS = {
    alias: cohort for cohort in COHORTS for alias in (cohort.name, *cohort.aliases)
}


def resolve_cohort(cohort: Cohort | str) -> Cohort:
    """Look up a cohort by case-insensitive name or alias. A `Cohort` is returned unchanged."""
    if isinstance(cohort, Cohort):
        return cohort
    if cohort.lower() not in COHORT_BY_ALIAS:
        raise UnknownCohortError(
            f"unknown cohort {cohort!r}; use one of {list(COHORT_BY_ALIAS)}"
        )
    return COHORT_BY_ALIAS[cohort.lower()]
