"""Test recodes, free-text date parsing and data dictionary casts against hand-computed values."""

from __future__ import annotations

from datetime import date

import pytest

from formloom.functions.cells import quote_literal, quote_identifier
from formloom.functions.dates import clean_month, clean_year, utc_date
from formloom.functions.recodes import site_code, study_group
from formloom.functions.values import (
    parse_iso_date,
    parse_plain_number,
    parse_bounded_integer,
)
from formloom.operators.cleaning import (
    add_partial_dates,
    apply_dictionary,
    binarize_columns,
    flip_columns,
)
from formloom.operators.tables import create_local_table
from formloom.plans.dictionary import Field
from tests.support import assert_rows, make_row, make_string_df

EMPTY = {"": None, None: None}


def assert_maps(spark, expression, expected: dict) -> None:
    input_df = make_string_df(spark, ["x"], [(text,) for text in expected])
    assert dict(input_df.select("x", expression).collect()) == expected


def test_binarize_matches_exact_strings_and_prefers_yes_over_missing(spark):
    expected = {"1": 1, "2": 1, "0": 0, "-88": None, "x": 0, " 1": 0, "1.0": 0, **EMPTY}
    df = make_string_df(spark, ["text", "x"], [(text, text) for text in expected])
    assert_rows(
        binarize_columns(df, ["x"], yes=[1, "2"], missing=["2", -88]), expected.items()
    )


def test_recodes_accept_numeric_columns_and_treat_nan_as_missing(spark):
    rows = [(1, 1.0), (2, 0.0), (3, float("nan")), (4, -88.0), (5, None)]
    df = create_local_table(spark, rows, "id int, x double")
    binarized_df = binarize_columns(df, ["x"], yes=["1"], missing=[-88])
    assert_rows(binarized_df, [(1, 1), (2, 0), (3, None), (4, None), (5, None)])
    flipped_df = flip_columns(df, {"x": "x"})
    assert_rows(flipped_df, [(1, 0), (2, 1), (3, None), (4, 1), (5, None)])


def test_flip_compares_values_numerically(spark):
    expected = {
        "1": 0,
        "1.0": 0,
        " 01\t": 0,
        "0": 1,
        "-88": 1,
        "1d": 1,
        " ": 1,
        **EMPTY,
    }
    df = make_string_df(spark, ["x"], [(text,) for text in expected])
    assert_rows(flip_columns(df, {"x": "y"}), expected.items())


def test_flipping_twice_restores_binary_values(spark):
    df = make_string_df(spark, ["x"], [("0",), ("1",), (None,)])
    restored_df = flip_columns(flip_columns(df, {"x": "y"}), {"y": "y"})
    assert_rows(restored_df, [("0", 0), ("1", 1), (None, None)])


def test_cleans_year_and_month_and_derives_partial_dates(spark):
    cases = [
        ("2021", "3", 2021, 3.0, date(2021, 3, 1)),
        ("19", "12", 2019, 12.0, date(2019, 12, 1)),
        ("1921", "4.0", 2021, 4.0, date(2021, 4, 1)),
        ("2025", None, 2025, None, date(2025, 6, 1)),
        ("2021", "13", 2021, None, date(2021, 6, 1)),
        ("2021", "12.5", 2021, None, date(2021, 6, 1)),
        ("2021", "NaN", 2021, None, date(2021, 6, 1)),
        ("2021", "3d", 2021, None, date(2021, 6, 1)),
        ("2021", "0", 2021, 0.0, None),
        ("2021", "0.4", 2021, 0.4, None),
        ("2021", "6.5", 2021, 6.5, date(2021, 7, 1)),
        ("2021", "\N{NO-BREAK SPACE}1e1\t", 2021, 10.0, date(2021, 10, 1)),
        ("2021\N{EM SPACE}", "3", 2021, 3.0, None),
        ("2021.0", "3", None, 3.0, None),
        ("2018", "-1", None, None, None),
        ("2026", "May", None, None, None),
        (None, "3", None, 3.0, None),
    ]
    df = make_string_df(spark, ["a_dty", "a_dtm"], [case[:2] for case in cases])
    cleaned_df = df.withColumns(
        {"year": clean_year("a_dty", 2025), "month": clean_month("a_dtm")}
    )
    assert_rows(add_partial_dates(cleaned_df, ["a"], as_of_year=2025), cases)


def test_max_valid_year_defaults_to_current_year(spark):
    year = date.today().year
    assert_maps(spark, clean_year("x"), {str(year): year, str(year + 2): None})


def test_strict_parsers_return_null_for_invalid_input(spark):
    nulls = dict.fromkeys(["", " 1", "1\n", "+1", "1e1", "NaN", "٣", None])
    assert_maps(
        spark, parse_plain_number("x"), nulls | {"-7.50": -7.5, ".5": None, "5.": None}
    )
    assert_maps(
        spark,
        parse_bounded_integer("x", 0, 10),
        nulls | {"007": 7, "11": None, "9" * 30: None},
    )
    dates = {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None}
    assert_maps(spark, parse_iso_date("x"), nulls | dates)


def test_derives_study_group_and_site_code(spark):
    cases = [
        ("PT10412-1", "1", "1", "Acute Infected", "0412"),
        ("PT104", "0", "1", "Acute Uninfected", "04"),
        ("PT", "1", "0", "Post-acute Infected", ""),
        ("PT10412-2", "0", "0", "Post-acute Uninfected", "0412"),
        ("PT10412-3", "1.0", "1", None, "0412"),
        ("PT10412-4", "1", None, None, "0412"),
    ]
    df = make_string_df(
        spark, ["record_id", "infect_yn", "acute_yn"], [case[:3] for case in cases]
    )
    assert_rows(df.select("*", study_group(), site_code()), cases)


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    df = spark.sql(
        "VALUES (timestamp_seconds(86399)), (timestamp_seconds(-1)) AS t (at)"
    )
    assert_rows(df.select(utc_date("at")), [(date(1970, 1, 1),), (date(1969, 12, 31),)])


@pytest.mark.parametrize(
    "text", ["it's", "a\\'; --", "`a`.b", "${spark.master}", "a\nb"]
)
def test_sql_quoting_round_trips_identifiers_and_literals(spark, text):
    df = spark.range(1).selectExpr(f"{quote_literal(text)} AS value")
    assert df.first().value == text
    if "$" not in text:
        assert df.toDF(text).selectExpr(quote_identifier(text)).columns == [text]


def test_apply_dictionary_maps_labels_and_casts_types(spark):
    fields = [
        Field("sex", type="radio", choices="0, Male | 1, Female, cis | 1, Again"),
        Field("ill", type="yesno"),
        Field("race", type="checkbox"),
        Field("age", validation="integer", minimum="18", maximum="old"),
        Field("kg", validation="number", maximum="300"),
        Field("seen", validation="date_ymd", minimum="2021-01-01"),
    ]
    df = make_string_df(
        spark,
        ["sex", "ill", "race____88", "age", "kg", "seen", "other"],
        [
            ("1", "0", "1", "018", "70.5", "2021-01-01", "007"),
            ("2", "yes", "0", "-88", "999", "2020-12-31", ""),
            (None, "", " ", "20.0", "7,5", "2021-02-30", None),
        ],
    )
    assert_rows(
        apply_dictionary(df, fields),
        [
            ("Female, cis", "No", True, 18, 70.5, date(2021, 1, 1), "007"),
            (None, None, False, None, None, None, ""),
            (None,) * 7,
        ],
    )
