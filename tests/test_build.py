"""End-to-end tests for building snapshots from release files and DataFrames."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from formloom import (
    IncompleteReleaseError,
    Release,
    RepeatedKeyError,
    SnapshotConflictError,
    SnapshotNotFoundError,
    audited_forms,
    build_snapshot,
    erase_records,
    load_cohort,
    open_release,
    read_snapshot,
    refresh_forms,
    refresh_snapshot,
    write_forms,
)
from formloom.__main__ import main
from formloom.names import BASELINE, EVENT, FORM, RECORD
from formloom.plans.cohorts import ADULT
from tests.support import (
    assert_rows,
    collect_multiset,
    make_dictionary,
    make_export,
    get_physical_plan,
    make_row,
    make_string_df,
)

DT = "20251206"
EXPORT = """record_id,redcap_event_name,infect_yn,acute_yn,zip,about_complete,vacc_vaccyn
PT10412-1,baseline_arm_1,1,0,00501,2,10
PT10412-1,followup_1_arm_1,,,,,9
PT10977-2,baseline_arm_1,,,02139,2,
PT10977-3,baseline_arm_1,0,1,,0,1
""".replace(
    ",", "\t"
)
DICTIONARY = """Variable / Field Name,Form Name,Field Type
record_id,enrollment,text
infect_yn,enrollment,yesno
acute_yn,enrollment,yesno
zip,about,text
vacc_vaccyn,vaccine_status,radio
"""
EVENT_MAP = "unique_event_name,form\nb,enrollment\nb,about\nb,vaccine_status\nf,vaccine_status\n"


@pytest.fixture
def releases(tmp_path) -> str:
    for cohort in ("Adult", "Pediatric", "Pregnancy"):
        release_dir = tmp_path / "releases" / f"STUDY{cohort}_Data_202512.1"
        release_dir.mkdir(parents=True)
        (release_dir / "redcap_data.tsv").write_text(EXPORT)
        (release_dir / "STUDY_DataDictionary_1.csv").write_text(DICTIONARY)
        (release_dir / "STUDY_eventmap_1.csv").write_text(EVENT_MAP)
    return str(tmp_path / "releases")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "snapshots [new]")


def make_release(spark, rows, due_once=("a", "b"), **forms) -> Release:
    event_map = make_string_df(spark, [FORM], [(form,) for form in due_once])
    dictionary = make_dictionary(spark, **(forms or {"a": "x", "b": "y"}))
    return Release(make_export(spark, rows, ["x", "y"]), dictionary, event_map)


def make_changes(spark, rows):
    """Create change records timestamped in input order. `change_kind` defaults to upsert."""
    changes = [
        {"change_kind": "upsert", "change_id": str(n)} | r for n, r in enumerate(rows)
    ]
    change_id = F.col("change_id").cast("bigint")
    df = make_export(spark, changes, ["x", "y"])
    return df.withColumns(
        {"change_id": change_id, "saved_at": F.timestamp_seconds(change_id)}
    )


def test_adult_release_builds_form_and_core_tables(spark, releases, out_dir):
    snapshot = load_cohort(spark, "Adult", DT, releases, out_dir)
    assert snapshot.was_built and snapshot.is_complete and snapshot.quarantine is None
    assert {name: df.count() for name, df in snapshot.forms.items()} == (
        {"about": 2, "enrollment": 2, "vaccine_status": 3}
    )
    assert " ".join(snapshot.core.columns) == (
        "record_id redcap_event_name zip form infect_yn acute_yn vacc_base_f study_grp site"
    )
    assert_rows(
        snapshot.core.drop(EVENT),
        [
            (
                "PT10412-1",
                "00501",
                "about",
                "1",
                "0",
                "10",
                "Post-acute Infected",
                "0412",
            ),
            ("PT10977-2", "02139", "about", None, None, None, None, "0977"),
        ],
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("build-*"))


def test_non_adult_cohorts_have_placeholder_core_tables(spark, releases, out_dir):
    pediatric = load_cohort(spark, "ped", DT, releases, out_dir)
    assert (pediatric.core.columns, pediatric.core.count()) == ([RECORD, EVENT], 0)
    assert_rows(pediatric.forms["about"], [("2",), ("2",), ("0",)], "about_complete")
    pregnancy = load_cohort(spark, "pregnancy", DT, releases, out_dir)
    assert pregnancy.forms == {} and pregnancy.tables["core"].isEmpty()
    with pytest.raises(IncompleteReleaseError):
        load_cohort(spark, "cong", DT, releases, out_dir)
    assert {path.name for path in Path(out_dir).iterdir()} == {
        f"pediatric_{DT}",
        f"pregnancy_{DT}",
    }


def test_snapshot_is_reused_unmodified_until_recompiled(spark, out_dir):
    def get_mtimes() -> dict:
        return {path: path.stat().st_mtime_ns for path in Path(out_dir).rglob("*")}

    load_cohort(
        spark, "adult", DT, make_release(spark, [make_row("old", x="1")]), out_dir
    )
    mtimes_before = get_mtimes()
    reused = load_cohort(spark, "ADULT", DT, "/no/such/folder", out_dir)
    assert not reused.was_built and get_mtimes() == mtimes_before
    assert_rows(reused.core, [("old",)], RECORD)

    new_release = make_release(spark, [make_row("new", x="1")], a="x")
    rebuilt = load_cohort(spark, "adult", DT, new_release, out_dir, recompile=True)
    assert rebuilt.was_built and rebuilt.form_names == ["a"]
    assert_rows(rebuilt.core, [("new",)], RECORD)


def test_interrupted_build_is_not_reused_and_rebuild_removes_stale_forms(
    spark, out_dir
):
    def interrupt_build(path: str) -> None:
        raise InterruptedError(path)

    old_release = make_release(
        spark, [make_row("old", x="1", y="1")], a="x", retired="y"
    )
    with pytest.raises(InterruptedError):
        load_cohort(
            spark, "adult", DT, old_release, out_dir, on_written=interrupt_build
        )
    assert read_snapshot(spark, "adult", out_dir).form_names
    with pytest.raises(SnapshotNotFoundError):
        read_snapshot(spark, "adult", out_dir, complete_only=True)

    rebuilt = load_cohort(
        spark, "adult", DT, make_release(spark, [make_row("new", x="1")]), out_dir
    )
    assert rebuilt.was_built and rebuilt.form_names == ["a", "b"]
    assert_rows(rebuilt.form_keys(), [("a", "new")], FORM, RECORD)


@pytest.mark.parametrize(
    "second_event", [BASELINE, "another event"], ids=["key", "core record"]
)
def test_duplicate_key_fails_build_before_writing(spark, out_dir, second_event):
    release = make_release(
        spark, [make_row("r", x="1", y="1"), make_row("r", second_event, y="1")]
    )
    with pytest.raises(RepeatedKeyError) as exc_info:
        build_snapshot(spark, "adult", DT, release, out_dir)
    assert exc_info.value.surplus_rows == {"b": 1}
    assert not Path(out_dir).exists()


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_quarantines_conflicts_and_removes_duplicates(
    spark, out_dir, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = [
        *(
            make_row("copies", x="1", x___1=checkbox, y="7")
            for checkbox in ("", None, None)
        ),
        *(make_row("conflict", x="1", y=answer) for answer in "7789"),
        *(make_row("two events", event, x="1") for event in "ef"),
        *(
            make_row("one left", event, x=answer)
            for event, answer in ("e1", "e2", "f3")
        ),
    ]
    release = make_release(spark, rows)
    snapshot = build_snapshot(
        spark, "adult", DT, release, out_dir, on_repeats="quarantine"
    )
    expected_core = [
        ("copies", "1", "7"),
        ("conflict", "1", None),
        ("one left", "3", None),
    ]
    assert_rows(snapshot.core, expected_core, RECORD, "x", "y")
    assert collect_multiset(snapshot.forms["a"], RECORD)["two events",] == 2
    assert_rows(
        snapshot.quarantine.selectExpr(
            FORM, "reason", RECORD, "coalesce(answers.x, answers.y)"
        ),
        [
            *(("b", "repeated_key", "conflict", answer) for answer in "789"),
            *(("a", "repeated_key", "one left", answer) for answer in "12"),
            *[("a", "repeated_record", "two events", "1")] * 2,
        ],
    )


def test_build_succeeds_when_read_tasks_are_retried(spark, out_dir):
    @F.udf("string")
    def fail_first_attempt(record):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up failure")
        return record

    rows = [
        make_row(record, x=answer) for record, answer in ("a1", "b1", "b1", "c1", "c2")
    ]
    release = make_release(spark, rows, a="x")
    release = replace(
        release,
        export=release.export.coalesce(1).withColumn(
            RECORD, fail_first_attempt(RECORD)
        ),
    )
    snapshot = build_snapshot(
        spark, "adult", DT, release, out_dir, on_repeats="quarantine"
    )
    assert_rows(snapshot.forms["a"], [("a",), ("b",)], RECORD)
    assert_rows(snapshot.quarantine, [("c",), ("c",)], RECORD)


def test_audited_forms_returns_forms_without_writing_snapshot(spark, releases):
    forms = audited_forms(open_release(spark, "adult", DT, releases), "adult")
    assert_rows(forms["about"], [("00501",), ("02139",)], "zip")
    assert "FileScan text" not in get_physical_plan(forms["about"])
    with pytest.raises(RepeatedKeyError):
        audited_forms(make_release(spark, [make_row("r", x="1")] * 2), "adult")


def test_spine_form_determines_core_records(spark, out_dir):
    release = make_release(
        spark, [make_row("only a", x="1"), make_row("only b", y="1")]
    )
    snapshot = build_snapshot(spark, replace(ADULT, spine="b"), DT, release, out_dir)
    assert_rows(
        snapshot.core, [("only b", "b", None, None)], RECORD, FORM, "x", "vacc_base_f"
    )


def test_core_is_empty_but_typed_without_single_event_forms(spark, out_dir):
    release = make_release(
        spark, [make_row("r", x="1")], due_once=["a", "a", None, "unknown"]
    )
    core = build_snapshot(spark, "adult", DT, release, out_dir).core
    assert core.isEmpty() and dict(core.dtypes)[RECORD] == "string"


def test_core_column_collision_fails_build_before_writing(spark, out_dir):
    with pytest.raises(ValueError, match=r"\['x'\]"):
        build_snapshot(
            spark, "adult", DT, make_release(spark, [], a="x", b="x y"), out_dir
        )
    assert not Path(out_dir).exists()


def test_cli_builds_reuses_and_reports_failures(spark, releases, out_dir, capsys):
    dir_args = ["--releases", releases, "--snapshots", out_dir]
    exit_codes = [
        main([cohort, DT, *dir_args]) for cohort in ("Pregnancy", "pregnancy", "cong")
    ]
    captured = capsys.readouterr()
    assert exit_codes == [0, 0, 1]
    assert [line.split()[0] for line in captured.out.splitlines()] == ["built", "found"]
    assert "has no file for" in captured.err


def test_cli_defaults_to_workspace_directories(spark, releases, tmp_path):
    shutil.copytree(releases, tmp_path / "project-files")
    # Use a subprocess because a running Spark session cannot change its working directory.
    result = subprocess.run(
        [sys.executable, "-m", "formloom", "adult", DT],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert (
        f"built project-files/DM/adult_{DT} with 3 forms" in result.stdout
    ), result.stderr
    assert (
        read_snapshot(spark, "adult", f"{tmp_path}/project-files/DM").core.count() == 2
    )


def test_build_from_multi_split_file_cleans_up_checkpoints(
    spark, releases, out_dir, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    export_path = next(Path(releases).glob("STUDYAdult*/redcap_data.tsv"))
    export_path.write_text(
        EXPORT + "".join(f'{n}\te\t\t\t"{n}\n{n}"\t\t\r\n' for n in range(1000))
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("*/"))
    core = build_snapshot(spark, "adult", DT, releases, out_dir).core
    assert core.filter("zip = record_id || '\n' || record_id").count() == 1000
    assert set(checkpoint_dir.glob("*/")) == dirs_before


def test_forms_only_snapshots_are_not_treated_as_full_builds(spark, out_dir):
    release = make_release(spark, [make_row("r", x="1")] * 2)
    next_dt = "20260306"
    previous = write_forms(release, "adult", DT, out_dir)
    changes = make_changes(spark, [make_row("s", x="1")])
    refresh_forms(previous, changes, release.dictionary, "adult", next_dt, out_dir)
    with pytest.raises(SnapshotNotFoundError, match="forms only"):
        read_snapshot(spark, "adult", out_dir).core.count()
    with pytest.raises(RepeatedKeyError):
        load_cohort(spark, "adult", DT, release, out_dir)
    with pytest.raises(ValueError, match="not a full build"):
        refresh_snapshot(
            previous, changes, release.dictionary, None, "adult", next_dt, out_dir
        )

    full_build = load_cohort(
        spark, "adult", next_dt, make_release(spark, [make_row("s", x="1")]), out_dir
    )
    assert full_build.was_built and full_build.core.count() == 1
    with pytest.raises(SnapshotConflictError):
        write_forms(release, "adult", next_dt, out_dir)
    assert not write_forms(
        release, "adult", next_dt, out_dir, replace_build=True
    ).is_full_build


def test_recompile_replaces_snapshot_in_cohort_subdirectory(spark, out_dir):
    make_string_df(spark, [RECORD], [("old",)]).write.parquet(
        f"{out_dir}/adult/{DT}/core.parquet"
    )
    Path(out_dir, "adult", DT, "snapshot.json").write_text("done")
    release = make_release(spark, [make_row("new", x="1")])
    for recompile, expected_record in ((False, "old"), (True, "new"), (False, "new")):
        snapshot = load_cohort(
            spark, "adult", DT, release, out_dir, recompile=recompile
        )
        assert_rows(snapshot.core, [(expected_record,)], RECORD)


def test_incremental_refresh_matches_full_rebuild(spark, out_dir):
    unchanged_rows = [
        make_row("settled", x="1"),
        make_row("disputed", x="1", y="1"),
        make_row("single again", x="1"),
        make_row("doubled", x="1"),
        *(make_row("still disputed", y=answer) for answer in "12"),
    ]
    deleted_rows = [
        make_row("settled", instrument="i", x="2"),
        make_row("single again", "e", x="1"),
        make_row("moved", x="1"),
    ]
    upserts = [
        make_row("disputed", instrument="i", y="2"),
        make_row("doubled", "e", x="1"),
        make_row("moved", x="", y="5"),
    ]
    deletes = [row | {"change_kind": "delete"} for row in deleted_rows]
    old, merged = (
        make_release(spark, unchanged_rows + rows) for rows in (deleted_rows, upserts)
    )
    previous = build_snapshot(spark, "adult", DT, old, out_dir, on_repeats="quarantine")
    rebuilt = build_snapshot(
        spark, "adult", "20260101", merged, out_dir, on_repeats="quarantine"
    )
    changes = make_changes(spark, deletes + upserts)
    refresh_snapshot(
        previous, changes, old.dictionary, old.event_map, "adult", "20260306", out_dir
    )

    refreshed = load_cohort(spark, "adult", "20260306", "/no/such/folder", out_dir)
    expected_core = [("settled", None), ("disputed", None), ("single again", None)]
    assert_rows(refreshed.core, expected_core, RECORD, "y")
    contents = [
        [
            collect_multiset(t)
            for t in (
                s.core,
                *s.forms.values(),
                s.quarantine.selectExpr("to_json(struct(*))"),
            )
        ]
        for s in (refreshed, rebuilt)
    ]
    assert contents[0] == contents[1]


def test_erase_records_covers_forms_core_and_quarantine_in_all_layouts(
    spark, out_dir, tmp_path
):
    rows = [
        make_row(record, x="1", y=answer)
        for record in ("gone", "stays")
        for answer in "12"
    ]
    for _ in range(2):
        build_snapshot(
            spark,
            "adult",
            DT,
            make_release(spark, rows),
            out_dir,
            on_repeats="quarantine",
        )
    make_export(spark, rows).write.parquet(f"{out_dir}/pediatric/1/visits.parquet")
    Path(out_dir, "pediatric/1/snapshot.json").write_text("done")
    withdrawn = make_string_df(spark, [RECORD], [("gone",), ("gone",), (None,)])
    new_dir = tmp_path / "new"

    report = erase_records(out_dir, withdrawn, str(new_dir))
    assert_rows(report.drop("snapshot"), [(DT, "a", 1, 1, 1), (DT, "b", 0, 0, 0)])
    files = [str(path) for path in new_dir.rglob("part-*")]
    assert_rows(spark.read.schema(f"{RECORD} string").parquet(*files), [("stays",)] * 6)
    assert (
        load_cohort(
            spark, "adult", DT, "/no/such/folder", str(new_dir)
        ).quarantine.count()
        == 2
    )
    assert read_snapshot(spark, "adult", out_dir).core.count() == 2
    assert_rows(
        erase_records(str(new_dir), withdrawn, f"{new_dir}2"), [(0,), (0,)], "n_erased"
    )
