"""Tests for longitudinal operators, using hand-computed boundary cases."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from formloom.operators import timelines, visits
from formloom.operators.tables import create_local_table
from tests.support import assert_rows, make_export, make_row

SCHEDULE = [f"v{visit_no}" for visit_no in range(12)]


def date_at_day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def make_visit_rows(
    record_id: str, field: str, answers: dict[int, str | None]
) -> list[dict]:
    return [
        make_row(record_id, f"v{visit_no}", **{field: answer})
        for visit_no, answer in answers.items()
    ]


def test_carry_forward_fills_gaps_and_refusals_through_last_visit(spark):
    rows = make_visit_rows("a", "kg", {1: None, 7: "70", 8: "-88", 10: "72", 11: ""})
    rows += [
        make_row("a", "unscheduled", kg="99"),
        *make_visit_rows("never weighed", "kg", {0: None}),
    ]
    filled_df = visits.carry_forward(make_export(spark, rows), ["kg"], SCHEDULE)
    expected = [(7, "70", 0), (8, "70", 1), (9, "70", 2), (10, "72", 0), (11, "72", 1)]
    assert_rows(filled_df, expected, "visit_no", "answer", "visits_carried")


def test_kaplan_meier_censors_participants_who_drop_out_while_ill(spark):
    rows = [
        *make_visit_rows("recovers", "ill", {0: "0", 1: "1", 2: "0", 3: "1"}),
        *make_visit_rows("leaves", "ill", {0: "1", 1: "1"}),
        *make_visit_rows("leaves", "ill", {1: "0"}),
        *make_visit_rows("slow", "ill", {0: "1", 3: "0"}),
        *make_visit_rows("still ill", "ill", {2: "1", 6: "1"}),
        *make_visit_rows("never ill", "ill", {0: "0"}),
    ]
    export = make_export(spark, rows, ["infect_yn", "acute_yn"])
    spells = visits.illness_spells(export, "ill", SCHEDULE)
    curve = visits.kaplan_meier(spells, "study_grp", "visits_elapsed").drop("study_grp")
    assert_rows(curve, [(1, 4, 1, 1, 0.75), (3, 2, 1, 0, 0.375), (4, 1, 0, 1, 0.375)])


@pytest.mark.parametrize(
    ("as_of", "visits_due"), [(29, 0), (30, 1), (120, 1), (121, 2)]
)
def test_visit_is_due_when_grace_period_ends(spark, as_of, visits_due):
    rows = [
        make_row("a", "enrollment", enroll_dt=str(date_at_day(0))),
        make_row("a", "v1", visit_dt="unreadable"),
    ]
    retention = visits.retention(make_export(spark, rows), SCHEDULE, date_at_day(as_of))
    assert_rows(
        retention,
        [(date_at_day(0), 0, 1, 0, 0.0), (date_at_day(0), 1, 1, 1, 1.0)][:visits_due],
    )


def test_window_deviations_flags_only_visits_outside_grace_period(spark):
    day_offsets = {0: 30, 1: 31, 2: -30, 3: -31}
    rows = make_visit_rows(
        "a",
        "visit_dt",
        {n: str(date_at_day(91 * n + days)) for n, days in day_offsets.items()},
    )
    rows += [
        make_row("a", "enrollment", enroll_dt=str(date_at_day(0))),
        make_row("b", "v0", visit_dt=str(date_at_day(999))),
    ]
    deviations = visits.window_deviations(make_export(spark, rows), SCHEDULE)
    expected = [(1, 31, "late"), (3, -31, "early")]
    assert_rows(deviations, expected, "visit_no", "days_off", "deviation")


def test_monthly_curve_fills_empty_months_and_only_prior_doses_count(spark):
    reports = [
        ("ill", 1),
        ("ill", 1),
        ("ill", 4),
        ("dose", 1),
        ("dose", 2),
        ("dose", 4),
    ]
    rows = [("PT10412-1", report, date(2024, month, 1)) for report, month in reports]
    reports_df = create_local_table(
        spark, rows, "record_id string, report string, month_start date"
    )
    curve = visits.monthly_curve(reports_df.filter("report = 'ill'")).orderBy(
        "month_start"
    )
    assert [tuple(point[2:]) for point in curve.collect()] == [
        (1, 1),
        (0, 1),
        (0, 1),
        (1, 2),
    ]
    assert_rows(
        visits.doses_before_infections(reports_df, "dose").drop("record_id"),
        [(date(2024, 1, 1), None, None, 0), (date(2024, 4, 1), date(2024, 2, 1), 2, 2)],
    )


def test_as_of_join_returns_latest_result_within_max_age(spark):
    result_days = {"crp": [3, 10, 100, 250], "hb": [10]}
    rows = [
        ("a", test, date_at_day(n), value)
        for test in result_days
        for n in result_days[test]
        for value in (1, n)
    ]
    results = create_local_table(
        spark, rows, "record_id string, test string, result_date date, value int"
    )
    visit_rows = [("a", date_at_day(day)) for day in range(400)]
    visits_df = create_local_table(
        spark, visit_rows, "record_id string, visit_date date"
    )
    expected = []
    for visit_day in range(400):
        recent_days = {
            test: [n for n in result_days[test] if 0 <= visit_day - n <= 90]
            for test in result_days
        }
        matches = [
            (date_at_day(visit_day), test, max(days), visit_day - max(days))
            for test, days in recent_days.items()
            if days
        ]
        expected += matches or [(date_at_day(visit_day), None, None, None)]
    latest_df = timelines.latest_results(visits_df, results, max_age_days=90)
    assert_rows(latest_df, expected, "visit_date", "test", "value", "days_before")


def test_severe_episode_ends_on_below_threshold_or_missing_day(spark):
    diary = [(0, 6), (1, 2), (1, 9), (1, 9), (2, 5), (3, 7), (5, 10), (6, None)]
    rows = [("a", date_at_day(day), severity) for day, severity in diary]
    entries = create_local_table(
        spark, rows, "record_id string, day date, severity int"
    )
    assert_rows(
        timelines.severe_episodes(entries, threshold=6).drop("record_id"),
        [
            (date_at_day(0), date_at_day(1), 2, 9, 7.5),
            (date_at_day(3), date_at_day(3), 1, 7, 7.0),
            (date_at_day(5), date_at_day(5), 1, 10, 10.0),
        ],
    )
