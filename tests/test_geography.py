"""Tests for mapping ZIP codes to states and Census divisions."""

from __future__ import annotations

import pytest

from formloom.operators.geography import CENSUS_DIVISIONS, add_region, zip_index
from formloom.sources.delimited import read_zip_lookup
from tests.support import assert_rows, get_physical_plan, make_string_df

LOOKUP = """state,zip,place
NY,501,a
MA,2139,b
NY,6390,"c, d"
CT,6320,e
NY,6391,f
PR,601,g
CA,94105,h
NH,3801,i
ME,3899,j
,3802,k
TX,,l
ca,94105-1234,m
"""
REGIONS = [
    ("00501", "NY", "Northeast: Middle Atlantic"),
    ("02139", "MA", "Northeast: New England"),
    ("02139", "MA", "Northeast: New England"),
    ("021", "MA", "Northeast: New England"),
    ("94105", "CA", "West: Pacific"),
    ("94105-1234", "ca", "Other"),
    ("063", "NY/CT", "Other"),
    ("038", "NH/ME", "Other"),
    ("00601", "PR", "Other"),
    *((code, None, "Other") for code in ("02199", "2139", "03802", "00000", "", None)),
]


@pytest.fixture
def lookup_file(tmp_path) -> str:
    (tmp_path / "zip.csv").write_text(LOOKUP)
    return str(tmp_path / "zip.csv")


@pytest.fixture
def homes(spark):
    return make_string_df(spark, ["home.zip"], [case[:1] for case in REGIONS])


def test_census_divisions_list_each_state_and_dc_once():
    states = " ".join(CENSUS_DIVISIONS.values()).split()
    assert len(states) == len(set(states)) == 51


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1 << 20, True), (10, False)])
def test_add_region_returns_same_rows_with_or_without_broadcast(
    homes, lookup_file, configure, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    regions_df = add_region(
        homes, "home.zip", lookup_file, "_now", max_broadcast_bytes=limit
    )
    assert regions_df.columns == ["home.zip", "region_state_now", "region_now"]
    assert_rows(regions_df, REGIONS)
    assert ("BroadcastHashJoin" in get_physical_plan(regions_df)) == is_broadcast


def test_zip_index_orders_states_by_source_line_not_row_order(spark, lookup_file):
    lookup = (
        read_zip_lookup(spark, lookup_file).repartition(3).sortWithinPartitions("state")
    )
    assert_rows(
        zip_index(lookup).filter("zip_key = '063'"), [("063", True, "NY/CT", "Other")]
    )
