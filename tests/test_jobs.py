"""Tests for the data written by the refresh and delivery jobs, beyond their returned reports."""

from __future__ import annotations

from pathlib import Path

from formloom import write_forms
from formloom.jobs.deliveries import split_deliveries
from formloom.jobs.refresh import refresh_forms
from formloom.names import FORM, ID_COLUMNS, RECORD
from formloom.operators.forms import split_forms
from formloom.queries.study import Study
from tests.support import assert_rows, collect_multiset, make_string_df


def test_incremental_refresh_matches_full_split_of_merged_export(
    spark, rough_tables, tmp_path
):
    study = Study(spark, rough_tables)
    out_dir = str(tmp_path)
    export = study.export()
    changes = study.table("adult_increments")
    rows_by_key = {}
    for export_row in export.collect():
        rows_by_key.setdefault(
            tuple(export_row[name] for name in ID_COLUMNS), []
        ).append(export_row)
    for change in changes.orderBy("saved_at", "change_id").collect():
        changed_row = tuple(change[name] for name in export.columns)
        rows_by_key[changed_row[: len(ID_COLUMNS)]] = (
            [] if change.change_kind == "delete" else [changed_row]
        )
    merged_df = make_string_df(
        spark, export.columns, [row for rows in rows_by_key.values() for row in rows]
    )

    old_snapshot = write_forms(study.release(), "adult", "20251206", out_dir)
    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(old_snapshot.path).rglob("*")
    }
    new_snapshot = refresh_forms(
        old_snapshot, changes, study.dictionary(), "adult", "20260306", out_dir
    )

    assert (
        new_snapshot.is_complete and new_snapshot.form_names == old_snapshot.form_names
    )
    for name, expected in split_forms(merged_df, study.forms()).items():
        assert collect_multiset(new_snapshot.forms[name]) == collect_multiset(expected)
    assert mtimes == {
        path: path.stat().st_mtime_ns for path in Path(old_snapshot.path).rglob("*")
    }


def test_writes_only_valid_deliveries_and_reports_skip_reasons(spark, tmp_path):
    valid_files = {
        "STUDY_DataDictionary_1.csv": "form_name,field_name,field_type\na,x,text\nb,y,\n",
        "STUDY_eventmap_1.csv": "",
        "deep/redcap_data.tsv": "y\trecord_id\tx___1\tx\n\tr1\t1\t007\n5\tr2\t1\t\nshort\n",
    }
    releases = {
        "sound": valid_files | {"later/redcap_data.tsv": "record_id\tx\nignored\t1\n"},
        "repeats": valid_files
        | {"deep/redcap_data.tsv": "record_id\tx\ty\nr\t1\t1\nr\t\t1\n"},
        "typeless": valid_files
        | {"STUDY_DataDictionary_1.csv": "Variable / Field Name,Form Name\nx,a"},
        "partial": {"redcap_data.tsv": "record_id\n"},
    }
    file_rows = [
        (f"in/{name}/{path}", text)
        for name in releases
        for path, text in releases[name].items()
    ]
    result = split_deliveries(
        make_string_df(spark, ["file_path", "file_text"], file_rows), str(tmp_path)
    )

    assert_rows(result.audit.filter("NOT passed"), [("in/repeats", "b", 2, 1, False)])
    assert sorted(
        result.forms.select("release_path", FORM, RECORD, "answers").collect()
    ) == [
        ("in/sound", "a", "r1", {"x": "007", "x___1": "1"}),
        ("in/sound", "b", "r2", {"y": "5"}),
    ]
    assert dict(result.skipped.collect()) == {
        "in/repeats": "repeated keys in b",
        "in/typeless": "the dictionary lacks: Field Type",
        "in/partial": "no file for: dictionary, event_map",
    }
