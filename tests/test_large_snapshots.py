"""Tests that snapshot builds and refreshes shuffle only the rows they need to."""

from __future__ import annotations

import pytest

from formloom import Release
from formloom.jobs import build, refresh
from formloom.operators import keys, quarantine
from tests import support

KEY = ["record_id", "redcap_event_name"]


@pytest.fixture
def release(spark, tmp_path) -> Release:
    """Return a two-form release of 1,000 records. Record 0 is duplicated with a conflicting age."""
    spark.range(1001).selectExpr(
        "string(id % 1000) AS record_id",
        "'baseline_arm_1' AS redcap_event_name",
        "string(id) AS age",
        "'1' AS cough",
    ).write.parquet(f"{tmp_path}/export")
    dictionary = support.make_dictionary(spark, person="age", symptoms="cough")
    return Release(spark.read.parquet(f"{tmp_path}/export"), dictionary)


@pytest.fixture
def changes(release, configure, monkeypatch):
    """Return a delete for record 7 and simulate a change set too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(refresh, "join_strategy", lambda _: "merge")
    return release.export.filter("record_id = '7'").selectExpr(
        "*",
        "1L AS change_id",
        "timestamp_seconds(0) AS saved_at",
        "'delete' AS change_kind",
    )


@pytest.mark.parametrize("n_deleted", [1, 500], ids=["sparse sieve", "full sieve"])
def test_refresh_does_not_shuffle_form_tables(
    spark, release, changes, tmp_path, monkeypatch, n_deleted
):
    monkeypatch.setattr("formloom.operators.joins._SIEVE_WORDS", 1)
    out_dir, plans = f"{tmp_path}/out", []

    def write_build_spy(draft, cohort, tables, *args) -> None:
        plans.extend(map(support.get_physical_plan, tables.values()))
        build.write_build(draft, cohort, tables, *args)

    monkeypatch.setattr(refresh, "write_build", write_build_spy)
    deleted_ids = spark.range(1, 1 + n_deleted).selectExpr("string(id) AS record_id")
    changes = deleted_ids.crossJoin(changes.drop("record_id"))
    old_snapshot = build.build_snapshot(
        spark, "adult", "20250101", release, out_dir, on_repeats="quarantine"
    )
    new_snapshot = refresh.refresh_snapshot(
        old_snapshot, changes, release.dictionary, None, "adult", "20250201", out_dir
    )
    expected = [(str(n), str(n)) for n in range(1 + n_deleted, 1000)]
    support.assert_rows(new_snapshot.forms["person"], expected, "record_id", "age")
    support.assert_rows(
        new_snapshot.quarantine, [("0", "0"), ("0", "1000")], "record_id", "answers.age"
    )
    assert len(plans) == 2 and not any("hashpartitioning" in plan for plan in plans)


def test_refresh_report_shuffles_only_changed_keys(release, changes, tmp_path):
    out_dir = f"{tmp_path}/out"
    old_snapshot = build.write_forms(release, "adult", "20250101", out_dir)
    new_snapshot = refresh.refresh_forms(
        old_snapshot, changes, release.dictionary, "adult", "20250201", out_dir
    )
    report = refresh.build_refresh_report(old_snapshot, new_snapshot, changes)
    support.assert_rows(
        report, [(form, 1001, 1000, 0, 1) for form in ("person", "symptoms")]
    )
    assert support.count_shuffled_rows(report) < 100


def test_finds_duplicate_records_without_broadcasting_core_forms(release):
    rejected_df = quarantine.find_duplicate_record_rows({"person": release.export})
    assert "BuildLeft" not in support.get_physical_plan(rejected_df)
    support.assert_rows(
        rejected_df, [("0", "0"), ("0", "1000")], "record_id", "answers.age"
    )
    assert "LeftSemi" in support.get_physical_plan(rejected_df)


def test_duplicate_detection_packs_many_forms_into_each_shuffled_row(spark):
    fields = [f"q{i}" for i in range(70)]
    rows = [support.make_row(str(n), **dict.fromkeys(fields, "1")) for n in range(20)]
    rows += [
        support.make_row("apart", q0="1"),
        support.make_row("apart", q32="1", q48="1"),
    ]
    rows += [support.make_row(name, **{name: "1"}) for name in ("q0", "q47", "q69") * 2]
    dictionary = support.make_dictionary(
        spark, **{f"form_{name}": name for name in fields}
    )
    release = Release(support.make_export(spark, rows), dictionary)
    duplicate_hashes = keys.find_duplicate_hashes(
        release.export, release.plan_forms("adult"), KEY
    )
    expected = (
        release.export.filter("record_id LIKE 'q%'")
        .select(keys.key_hash(KEY))
        .distinct()
    )
    assert support.collect_multiset(duplicate_hashes) == support.collect_multiset(
        expected
    )
    assert support.count_shuffled_rows(duplicate_hashes) <= 2 * len(rows)


def test_duplicate_detection_does_not_shuffle_rows_matching_no_form(release):
    export = release.export.selectExpr(
        *KEY, "if(record_id = '0', age, '') AS age", "'' AS cough"
    )
    duplicate_hashes = keys.find_duplicate_hashes(
        export, release.plan_forms("adult"), KEY
    )
    assert len(duplicate_hashes.collect()) == 1
    assert support.count_shuffled_rows(duplicate_hashes) <= 2


@pytest.mark.parametrize("n_repeated", [4, 200], ids=["sieve with room", "full sieve"])
def test_full_rows_are_materialized_only_when_prefilter_is_saturated(
    release, tmp_path, monkeypatch, n_repeated
):
    monkeypatch.setattr("formloom.operators.joins._SIEVE_WORDS", 1)
    export = release.export.union(
        release.export.filter(f"int(record_id) < {n_repeated}")
    )
    scratch_dir = tmp_path / "scratch"
    forms = release.plan_forms("adult")
    tables, rejected_df = quarantine.quarantine_conflicts(
        export, forms, str(scratch_dir)
    )
    support.assert_rows(tables["person"], [(str(n),) for n in range(1, 1000)], "age")
    support.assert_rows(
        tables["symptoms"], [(str(n),) for n in range(1000)], "record_id"
    )
    support.assert_rows(
        rejected_df, [("0", "0"), ("0", "1000")], "record_id", "answers.age"
    )
    assert any(scratch_dir.rglob("caught")) == (n_repeated == 200)
