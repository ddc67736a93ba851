"""Column names and conventions shared by all REDCap exports."""

from __future__ import annotations

from collections.abc import Iterable

RECORD = "record_id"
EVENT = "redcap_event_name"
INSTRUMENT = "redcap_repeat_instrument"
INSTANCE = "redcap_repeat_instance"
FORM = "form"

ID_COLUMNS = (RECORD, EVENT, INSTRUMENT, INSTANCE)

BASELINE = "baseline_arm_1"
REFUSED = "-88"
OPTION_SEPARATOR = "___"
STATUS_SUFFIX = "_complete"


def get_id_columns(columns: Iterable[str]) -> list[str]:
    """Return the ID columns in `columns`. A study without repeating forms has only two."""
    return [name for name in columns if name in ID_COLUMNS]


def get_data_columns(columns: Iterable[str]) -> list[str]:
    """Return all columns except the ID columns."""
    return [name for name in columns if name not in ID_COLUMNS]


def get_form_key_columns(columns: Iterable[str]) -> list[str]:
    """Return the unique key for one form's rows: all ID columns except the instrument."""
    return [name for name in get_id_columns(columns) if name != INSTRUMENT]
