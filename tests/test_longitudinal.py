"""Tests for answer history, case-control matching, trends and long visit schedules."""

from __future__ import annotations

import random
from datetime import date, datetime, timezone
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from formloom.models.matching import min_cost_matching
from formloom.names import RECORD
from formloom.operators.history import answer_history, answers_as_of
from formloom.operators.visits import retention
from formloom.queries import models
from tests.support import (
    assert_rows,
    collect_multiset,
    make_export,
    make_row,
    count_shuffled_rows,
    write_study_tables,
)


def timestamp_at_second(epoch_seconds: int) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


@cache
def compute_optimal_matching_score(
    case_ages: tuple[int, ...], control_ages: tuple[int, ...]
) -> tuple[int, int]:
    """Return the best (pair count, negated total age gap) for sorted ages.

    An optimal non-crossing matching always exists, so crossing pairs are not considered.
    """
    if not (case_ages and control_ages):
        return 0, 0
    scores = [
        compute_optimal_matching_score(case_ages[1:], control_ages),
        compute_optimal_matching_score(case_ages, control_ages[1:]),
    ]
    if (age_gap := abs(case_ages[0] - control_ages[0])) <= 5:
        n_pairs, neg_total_gap = compute_optimal_matching_score(
            case_ages[1:], control_ages[1:]
        )
        scores.append((n_pairs + 1, neg_total_gap - age_gap))
    return max(scores)


def test_answer_history_has_one_row_per_validity_interval(spark):
    releases = {
        timestamp_at_second(10): make_export(
            spark,
            [
                make_row("a", x="1", old="o"),
                make_row("b", x="10"),
                make_row("b", x="9"),
            ],
        ),
        timestamp_at_second(20): make_export(
            spark,
            [make_row("a", x="1"), make_row("c", x="overruled"), make_row("d", x="")],
        ),
    }
    change_log = [
        (1, 20, "c", "upsert", "5"),
        (2, 25, "a", "upsert", "1"),
        (3, 30, "a", "delete", "ignored"),
        (5, 40, "a", "upsert", "1"),
        (4, 40, "a", "upsert", "overruled"),
        (6, 5, "e", "upsert", "early"),
    ]
    rows = [
        make_row(record_id, change_id=str(n), saved_at=str(t), change_kind=kind, x=x)
        for n, t, record_id, kind, x in change_log
    ]
    changes = make_export(spark, rows * 2).withColumns(
        {
            "change_id": F.col("change_id").cast("bigint"),
            "saved_at": F.timestamp_seconds(F.col("saved_at").cast("bigint")),
        }
    )
    history = answer_history(releases, changes)
    validity_columns = map(F.unix_seconds, ("valid_from", "valid_to"))
    assert_rows(
        history.select(RECORD, "column_name", "answer", *validity_columns),
        [
            ("a", "x", "1", 10, 30),
            ("a", "x", "1", 40, None),
            ("a", "old", "o", 10, 20),
            ("b", "x", "9", 10, 20),
            ("c", "x", "5", 20, None),
            ("e", "x", "early", 5, 10),
        ],
    )
    assert_rows(
        answers_as_of(history, timestamp_at_second(20)),
        [("a", "1"), ("c", "5")],
        RECORD,
        "answer",
    )


def test_answer_history_shuffles_rows_before_unpivoting(spark):
    export = spark.range(100).selectExpr(
        "string(id) AS record_id", *(f"string(id + {n}) AS q{n}" for n in range(30))
    )
    changes = export.filter("record_id = '0'").selectExpr(
        "*",
        "1L AS change_id",
        "timestamp_seconds(30) AS saved_at",
        "'delete' AS change_kind",
    )
    history = answer_history(
        {timestamp_at_second(10): export, timestamp_at_second(20): export}, changes
    )
    assert len(history.collect()) == 3000 and count_shuffled_rows(history) <= 201


def test_skewed_key_handling_does_not_change_answer_history(spark, monkeypatch):
    rng = random.Random(0)

    def make_random_row(**fixed_values) -> dict:
        values = {name: rng.choice([None, "", "0", "0", "01", "é"]) for name in "xyz"}
        return make_row(
            str(rng.randrange(20)),
            instance=rng.choice([None, ""]),
            **values,
            **fixed_values,
        )

    def make_random_change(change_id: int) -> dict:
        kind = rng.choice(["delete", "upsert", "upsert"])
        saved_at = rng.randrange(5, 35, 5)
        return make_random_row(
            change_id=str(change_id), saved_at=str(saved_at), change_kind=kind
        )

    releases = {
        timestamp_at_second(t): make_export(
            spark, [make_random_row() for _ in range(50)]
        )
        for t in (10, 20)
    }
    changes = make_export(spark, list(map(make_random_change, range(120)))).withColumns(
        {
            "change_id": F.col("change_id").cast("bigint"),
            "saved_at": F.timestamp_seconds(F.col("saved_at").cast("bigint")),
        }
    )
    expected = collect_multiset(answer_history(releases, changes))
    for limit in (0, 5):
        monkeypatch.setattr("formloom.operators.history.MAX_GATHERED_ROWS", limit)
        assert collect_multiset(answer_history(releases, changes)) == expected


def test_matching_maximizes_pair_count_and_minimizes_age_gap():
    rng = random.Random(0)
    for _ in range(300):
        ages_by_group = [
            tuple(sorted(rng.choices(range(20, 45), k=rng.randrange(14))))
            for _ in range(2)
        ]
        (case_ages, case_counts), (control_ages, control_counts) = (
            np.unique(ages, return_counts=True) for ages in ages_by_group
        )
        age_gaps = np.abs(case_ages[:, None] - control_ages)
        pair_counts = min_cost_matching(
            case_counts, control_counts, np.where(age_gaps <= 5, age_gaps, np.inf)
        )
        assert (
            pair_counts.sum(),
            -(pair_counts * age_gaps).sum(),
        ) == compute_optimal_matching_score(*ages_by_group)
        assert (pair_counts.sum(axis=1) <= case_counts).all() and (
            pair_counts.sum(axis=0) <= control_counts
        ).all()


def test_matching_is_symmetric_and_prefers_more_pairs_over_exact_matches(
    spark, tmp_path
):
    participants = [
        ("1", "1", "30"),
        ("2", "1", "35"),
        ("3", "0", "35"),
        ("4", "0", "40"),
        ("5", "0", "46"),
    ]
    participants += [
        ("6", "1", "17"),
        ("7", "9", "46"),
        *((f"8{n}", str(n % 2), "70") for n in range(9)),
    ]
    rows = [
        make_row(f"PT10412-{n}", infect_yn=infected, age_years=age, biosex="1")
        for n, infected, age in participants
    ]
    rows += [rows[0], make_row("PT10977-1", infect_yn="1", age_years="46", biosex="1")]
    matched_df = models.match_uninfected_controls(
        spark, write_study_tables(spark, tmp_path, rows)
    )
    partners = dict(matched_df.select(RECORD, "partner_id").collect())
    assert [partners[f"PT10412-{n}"] for n in "125"] == ["PT10412-3", "PT10412-4", None]
    assert (
        sum(
            partners[partner_id] == record_id
            for record_id, partner_id in partners.items()
            if partner_id
        )
        == 12
    )
    assert_rows(
        matched_df,
        [("0412", 6, 10)] * 14 + [("0977", 0, 0)],
        "site",
        "n_pairs",
        "total_age_gap",
    )


def test_fits_linear_trend_with_standard_error_clustered_by_record(spark, tmp_path):
    def make_visit_row(record_id: str, event: str, answers: str, **values) -> dict:
        return make_row(
            record_id,
            f"{event}_arm_1",
            **{f"qol_q{n}": answer for n, answer in enumerate(answers, 1)},
            **values,
        )

    rows = [
        make_visit_row("a", "baseline", "1111", infect_yn="1"),
        make_visit_row("a", "followup_2", "2244999 "),
        make_visit_row("a", "followup_2", "1"),
        make_visit_row("a", "followup_3", "555"),
        make_visit_row("a", "closeout", "5555"),
        make_visit_row("b", "baseline", "2222", infect_yn="1"),
        make_visit_row("b", "followup_2", "2222"),
        make_visit_row("c", "baseline", "5555", infect_yn="0"),
    ]
    trends = models.fit_quality_of_life_trend(
        spark, write_study_tables(spark, tmp_path, rows)
    )
    # The fitted line is 1.5 + x / 2. The two records contribute 1 and -1 to the slope's score,
    # and the sum of squared deviations of x is 4.
    assert sorted(trends.collect()) == [
        ("0", 1, 1, None, None, None),
        ("1", 2, 4, 1.5, 0.5, pytest.approx(2**0.5 / 4)),
    ]


def test_retention_supports_70_visit_schedule(spark):
    rows = [
        make_row("r", "v0", enroll_dt="2020-01-01"),
        make_row("r", "v69", visit_dt="2021-01-01"),
    ]
    schedule = [f"v{visit_no}" for visit_no in range(70)]
    retention_df = retention(
        make_export(spark, rows), schedule, date(2025, 1, 1), days_between=7
    )
    assert_rows(
        retention_df, [(n, int(n == 69)) for n in range(70)], "visit_no", "n_attended"
    )
