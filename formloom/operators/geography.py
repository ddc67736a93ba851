"""Map ZIP codes to states and US Census divisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import ColumnOrName, as_column, string_map_literal
from formloom.operators.joins import MAX_BROADCAST_BYTES, join_by_key, join_strategy
from formloom.sources.delimited import read_zip_lookup

# The nine divisions of the US Census Bureau, as 'Region: Division', with their state abbreviations.
CENSUS_DIVISIONS = {
    "Northeast: New England": "CT MA ME NH RI VT",
    "Northeast: Middle Atlantic": "NJ NY PA",
    "Midwest: East North Central": "IL IN MI OH WI",
    "Midwest: West North Central": "IA KS MN MO ND NE SD",
    "South: South Atlantic": "DC DE FL GA MD NC SC VA WV",
    "South: East South Central": "AL KY MS TN",
    "South: West South Central": "AR LA OK TX",
    "West: Mountain": "AZ CO ID MT NM NV UT WY",
    "West: Pacific": "AK CA HI OR WA",
}
OTHER_REGION = "Other"

ZIP_LENGTH = 5
PREFIX_LENGTH = 3


def pad_zip(code: ColumnOrName) -> Column:
    """Left-pad a ZIP code to restore leading zeros. Longer codes are not truncated."""
    code = as_column(code)
    return F.lpad(code, F.greatest(F.length(code), F.lit(ZIP_LENGTH)), "0")


def census_division(state: ColumnOrName) -> Column:
    """Return the Census division for a state abbreviation, or 'Other' for any other value."""
    division_by_state = {
        s: label for label, states in CENSUS_DIVISIONS.items() for s in states.split()
    }
    return F.coalesce(
        F.try_element_at(string_map_literal(division_by_state), as_column(state)),
        F.lit(OTHER_REGION),
    )


def zip_index(lookup: DataFrame) -> DataFrame:
    """Aggregate a lookup (`line_no`, `zip`, `state`) to one row per full ZIP code and per prefix.

    Returns `zip_key`, `is_prefix`, `region_state` (the key's states in order of appearance, joined
    by '/') and `region`. A key that spans several states gets the region 'Other'.
    """
    padded_zip = pad_zip("zip")
    keys = F.explode(
        F.array(padded_zip, F.substring(padded_zip, 1, PREFIX_LENGTH))
    ).alias("zip_key")
    states = F.sort_array(F.collect_list(F.struct("line_no", "state")))["state"]
    return (
        lookup.filter("zip <> '' AND state <> ''")
        .select(keys, "state", "line_no")
        .groupBy("zip_key", "state")
        .agg(F.min("line_no").alias("line_no"))
        .groupBy("zip_key")
        .agg(F.array_join(states, "/").alias("region_state"))
        .select(
            "zip_key",
            (F.length("zip_key") == PREFIX_LENGTH).alias("is_prefix"),
            "region_state",
            census_division("region_state").alias("region"),
        )
    )


def add_region(
    df: DataFrame,
    zip_column: str,
    lookup: DataFrame | str,
    suffix: str = "",
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `region_state{suffix}` and `region{suffix}` for a ZIP column, keeping every row.

    Values must match a full code or a three-character prefix exactly; they are not padded. The
    lookup is a DataFrame as for `zip_index`, or the path of a CSV file with `zip` and `state`. Its
    size is measured first: if it is small, its index is broadcast and `df` is not shuffled.
    """
    if isinstance(lookup, str):
        lookup = read_zip_lookup(df.sparkSession, lookup)
    state_column = f"region_state{suffix}"
    region_column = f"region{suffix}"
    index = (
        zip_index(lookup)
        .drop("is_prefix")
        .toDF("_zip_key", state_column, region_column)
    )
    index = index.hint(
        join_strategy(lookup.select("zip", "state"), max_broadcast_bytes)
    )
    keyed = df.drop(state_column, region_column).withColumn(
        "_zip_key", as_column(zip_column).cast("string")
    )
    return (
        join_by_key(keyed, index, ["_zip_key"])
        .withColumn(
            region_column, F.coalesce(as_column(region_column), F.lit(OTHER_REGION))
        )
        .drop("_zip_key")
    )
