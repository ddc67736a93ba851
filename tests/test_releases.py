"""Tests for release folder and file discovery."""

from __future__ import annotations

import pytest

from formloom import IncompleteReleaseError
from formloom.operators.lake import catalog_releases
from formloom.sources.listing import list_files
from formloom.sources.releases import find_release, find_release_files
from tests.support import assert_rows

FILES = {
    "dictionary": "a/b/STUDY_DataDictionary_1.csv",
    "event_map": "STUDYAdult_eventmap_1.csv",
    "export": "a/redcap_data.tsv",
}


def touch(folder, *names: str) -> str:
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("x")
    return str(folder)


@pytest.mark.parametrize(
    ("dt", "chosen", "warns"),
    [
        ("20251206", "202512.2", False),
        ("20251031", "2025.10.1", False),
        ("20240101", "202512.2", True),
    ],
)
def test_selects_last_release_of_month_or_falls_back_to_last_overall(
    spark, tmp_path, caplog, dt, chosen, warns
):
    folders = [
        f"STUDYAdult_Data_{version}/x"
        for version in ("2025.10.1", "202512.10", "202512.2")
    ]
    base = touch(
        tmp_path,
        *folders,
        "STUDYAdult_Data_202512.3.zip",
        "STUDYPediatric_Data_202401/x",
    )
    assert find_release(spark, "Adult", dt, base) == f"{base}/STUDYAdult_Data_{chosen}"
    assert ("no release for the month" in caplog.text) == warns


def test_finds_files_recursively_and_selects_first_sorted_path(spark, tmp_path, caplog):
    non_matching_files = (
        "0/redcap_data.tsv.bak",
        "0/._redcap_data.tsv",
        "0/study_eventmap_1.csv",
    )
    base = touch(tmp_path, *FILES.values(), *non_matching_files, "b/redcap_data.tsv")
    assert find_release(spark, "adult", "20251206", base) == base
    assert find_release_files(spark, "adult", base) == {
        role: f"{base}/{path}" for role, path in FILES.items()
    }
    assert "ignoring a second export" in caplog.text


def test_incomplete_release_error_lists_missing_files(spark, tmp_path):
    with pytest.raises(IncompleteReleaseError, match="dictionary, event_map"):
        find_release_files(spark, "adult", touch(tmp_path, FILES["export"]))


def test_ignores_release_files_from_other_cohorts(spark, tmp_path):
    touch(tmp_path / "STUDYAdult_Data_202512.1", *FILES.values())
    with pytest.raises(IncompleteReleaseError):
        find_release_files(spark, "congenital", str(tmp_path))


def test_study_prefix_is_configurable(spark, tmp_path):
    names = [name.replace("STUDY", "A+B") for name in FILES.values()]
    folder = touch(tmp_path / "A+BAdult_Data_1", *names)
    assert (
        find_release(spark, "adult", "20251206", str(tmp_path), study="A+B") == folder
    )
    assert len(find_release_files(spark, "adult", folder, study="A+B")) == 3


def test_catalogs_releases_from_filesystem_listing(spark, tmp_path):
    touch(tmp_path / "my lake" / "site é" / "STUDYAdult_Data_1", *FILES.values())
    touch(tmp_path / "my lake" / "other", FILES["export"])
    catalog_df = catalog_releases(list_files(spark, str(tmp_path / "my lake")))
    expected = [("site é/STUDYAdult_Data_1", True), ("other", False)]
    assert_rows(catalog_df, expected, "release_path", "is_complete")
