"""Tests for finding, reading and replacing stored snapshots."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formloom import SnapshotConflictError, SnapshotNotFoundError, read_snapshot
from formloom.sources.storage import Storage
from formloom.sources.writing import draft_snapshot, write_snapshot
from tests.support import assert_rows, make_string_df

DT = "20251206"


def write_single_file_datasets(base, *paths: str) -> str:
    """Write each dataset as a single Parquet file, as non-Spark tools do."""
    for path in paths:
        (base / path).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"stored_at": [path]}), base / f"{path}.parquet")
    return str(base)


@pytest.mark.parametrize(
    ("folders", "dt", "found"),
    [
        (["adult_1", "adult_2", "pediatric_3", "adult_4_old"], None, "adult_2"),
        (["adult_1", "adult_2"], "1", "adult_1"),
        (["adult/2", "adult_2"], None, "adult/2"),
        (["adult/1", "adult_2", "3"], None, "adult_2"),
        (["2", "adult_2"], "2", "2"),
    ],
)
def test_resolves_snapshot_across_flat_nested_and_shared_layouts(
    spark, tmp_path, folders, dt, found
):
    base = write_single_file_datasets(
        tmp_path, *(f"{folder}/core" for folder in folders)
    )
    assert_rows(read_snapshot(spark, "ADULT", base, dt).core, [(f"{found}/core",)])


def test_reads_only_top_level_datasets_and_separates_forms_from_tables(spark, tmp_path):
    write_single_file_datasets(
        tmp_path / "congenital_1", "core", "visits", "formds_list_labs", "scratch/old"
    )
    snapshot = read_snapshot(spark, "cong", str(tmp_path))
    assert (list(snapshot.tables), list(snapshot.forms)) == (
        ["core", "visits"],
        ["labs"],
    )
    assert not snapshot.is_complete and snapshot.quarantine is None


def test_unknown_date_raises_and_empty_folder_warns(spark, tmp_path, caplog):
    (tmp_path / "adult_1").mkdir()
    with pytest.raises(SnapshotNotFoundError):
        read_snapshot(spark, "adult", str(tmp_path), "2")
    snapshot = read_snapshot(spark, "adult", str(tmp_path))
    assert snapshot.forms == {} and snapshot.core.isEmpty()
    assert "holds no datasets" in caplog.text


def test_complete_snapshot_requires_non_empty_marker(spark, tmp_path):
    base = write_single_file_datasets(
        tmp_path, "adult_1/core", "adult_2/core", "adult_3/core"
    )
    (tmp_path / "adult_1/snapshot.json").write_text("done")
    (tmp_path / "adult_2/snapshot.json").write_text("")
    assert_rows(
        read_snapshot(spark, "adult", base, complete_only=True).core,
        [("adult_1/core",)],
    )


def test_existing_snapshot_stays_readable_until_replacement_is_committed(
    spark, tmp_path
):
    base = str(tmp_path)
    old_df, new_df = (
        make_string_df(spark, ["x"], [(text,)]) for text in ("old", "new")
    )
    write_snapshot(spark, "adult", base, DT, {"kept": old_df, "retired": old_df})

    with pytest.raises(InterruptedError), draft_snapshot(
        spark, "adult", base, DT
    ) as draft:
        draft.write_forms({"kept": new_df})
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == [f"adult_{DT}"]
    assert_rows(
        read_snapshot(spark, "adult", base, complete_only=True).forms["kept"],
        [("old",)],
    )

    new_snapshot = write_snapshot(spark, "adult", base, DT, {"kept": new_df})
    assert new_snapshot.is_complete and new_snapshot.form_names == ["kept"]
    assert_rows(new_snapshot.forms["kept"], [("new",)])
    assert len(list(tmp_path.glob("_superseded/*/formds_list_retired.parquet"))) == 1


def test_rejects_snapshot_shadowed_by_shared_folder(spark, tmp_path):
    with pytest.raises(SnapshotConflictError, match="readers would get"):
        write_snapshot(
            spark, "adult", write_single_file_datasets(tmp_path, f"{DT}/core"), DT, {}
        )
    assert [path.name for path in tmp_path.iterdir()] == [DT]


def test_failed_publish_rolls_back_to_previous_snapshot(spark, tmp_path, monkeypatch):
    base, original_move = str(tmp_path), Storage.move
    old_forms, new_forms = (
        {"kept": make_string_df(spark, ["x"], [(text,)])} for text in ("old", "new")
    )
    write_snapshot(spark, "adult", base, DT, old_forms)

    def fail_on_publish(storage, source, target):
        if source.endswith("/snapshot"):
            raise OSError("a made-up failure")
        original_move(storage, source, target)

    monkeypatch.setattr(Storage, "move", fail_on_publish)
    with pytest.raises(OSError, match="made-up"):
        write_snapshot(spark, "adult", base, DT, new_forms)
    assert_rows(
        read_snapshot(spark, "adult", base, complete_only=True).forms["kept"],
        [("old",)],
    )


@pytest.mark.parametrize(("dt", "form"), [(DT, "x/../../y"), ("../12345", "x")])
def test_rejects_path_traversal_in_date_or_form_name(spark, tmp_path, dt, form):
    with pytest.raises(ValueError):
        write_snapshot(
            spark, "adult", str(tmp_path / "out"), dt, {form: spark.range(1)}
        )
    assert not list(tmp_path.iterdir())
