"""Normalize both data dictionary header styles to the same dot-separated names.

The API writes `field_name`, and the download page writes `Variable / Field Name`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formloom.functions.cells import ColumnOrName, string_map_literal

# Map dot-separated names that differ between the two styles to their canonical names.
_API_RENAMES = {
    "field.name": "vr.name",
    "select.choices.or.calculations": "choices.calculations.or.slider.labels",
}
_LABEL_RENAMES = {"variable.field.name": "vr.name"}

_PARENTHETICAL_OR_PUNCTUATION = r"(?U)\s\([^)]*\)|[^\p{L}\p{N}\s]"


def is_api_header(header: ColumnOrName) -> Column:
    """Check whether a header array is in API style, i.e. any name contains an underscore."""
    return F.array_join(header, "").contains("_")


def normalize_header(header: ColumnOrName) -> Column:
    """Convert a header array in either style to canonical dot-separated names."""
    return F.when(
        is_api_header(header), F.transform(header, _normalize_api_name)
    ).otherwise(F.transform(header, _normalize_label))


def _normalize_api_name(name: Column) -> Column:
    return _apply_renames(F.translate(name, "_", "."), _API_RENAMES)


def _normalize_label(label: Column) -> Column:
    words = F.regexp_replace(F.lower(label), _PARENTHETICAL_OR_PUNCTUATION, "")
    return _apply_renames(F.regexp_replace(words, r"(?U)\s+", "."), _LABEL_RENAMES)


def _apply_renames(name: Column, renames: dict[str, str]) -> Column:
    return F.coalesce(F.try_element_at(string_map_literal(renames), name), name)
