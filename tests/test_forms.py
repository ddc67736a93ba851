"""Tests for planning forms from the data dictionary, splitting exports and auditing keys."""

from __future__ import annotations

import pytest

from formloom import RepeatedKeyError, UnknownCohortError
from formloom.names import BASELINE, EVENT, FORM, ID_COLUMNS, RECORD
from formloom.operators.forms import (
    extract_form_table,
    render_answers,
    split_forms,
    stack_forms,
    unstack_form,
)
from formloom.operators.keys import (
    audit_keys,
    describe_duplicate_keys,
    require_unique_keys,
)
from formloom.operators.metadata import build_column_table, form_columns
from formloom.plans import dictionary as dictionaries
from formloom.plans.cohorts import ADULT, CONGENITAL, PEDIATRIC, resolve_cohort
from formloom.plans.dictionary import Field, normalize_dictionary, read_fields
from formloom.plans.forms import Form, plan_forms
from formloom.queries.study import Study
from tests.support import (
    assert_rows,
    collect_multiset,
    make_dictionary,
    make_export,
    make_row,
    make_string_df,
)

FIELDS = [
    Field(RECORD, "intake", "text"),
    Field("race", "intake", "checkbox"),
    Field("age", "intake", None),
    Field("age", "intake", "text"),
    Field("remarks", "intake", "notes"),
    Field("never_exported", "intake", "text"),
    Field("consent", "consent_options", "checkbox"),
    Field("orphan", None, "text"),
    Field("rx_yn", "covid_treatment", "yesno"),
]
COLUMNS = ["age", "race___1", "racer", "remarks", "intake_complete", "consent___1"]
COLUMNS += ["consent_options_complete", "orphan", "rx_yn"]


def test_resolve_cohort_ignores_case_and_accepts_aliases():
    assert [resolve_cohort(name) for name in ("ADULT", "Ped", "cong")] == [
        ADULT,
        PEDIATRIC,
        CONGENITAL,
    ]
    with pytest.raises(UnknownCohortError, match="infant"):
        resolve_cohort("infant")


@pytest.mark.parametrize(
    "header",
    [
        "field_name;form_name;field_type;select_choices_or_calculations;branching_logic",
        "Variable / Field Name;Form Name;Field Type;Choices, Calculations, OR Slider Labels;"
        "Branching Logic (Show field only if...)",
    ],
)
def test_both_header_styles_normalize_to_same_columns(spark, header):
    values = ("sex", "intake", "radio", "0, Male", "[a] = '1'")
    dictionary = normalize_dictionary(
        make_string_df(spark, header.split(";"), [values])
    )
    assert " ".join(dictionary.columns) == (
        "vr.name form.name field.type choices.calculations.or.slider.labels branching.logic"
    )
    assert read_fields(dictionary) == [Field(*values[:4], branching_logic=values[4])]


def test_read_fields_rejects_incomplete_or_oversized_dictionary(spark, monkeypatch):
    dictionary = make_dictionary(spark, intake="a b c")
    with pytest.raises(ValueError, match="field_type"):
        read_fields(dictionary.drop("field_type"))
    monkeypatch.setattr(dictionaries, "MAX_FIELDS", 2)
    with pytest.raises(ValueError, match="more than 2 rows"):
        read_fields(dictionary)


def test_checkbox_columns_are_selected_but_excluded_from_checks():
    assert plan_forms(FIELDS, [*ID_COLUMNS, *COLUMNS]) == [
        Form("intake", ("age", "race___1"), ("age",), notes=("remarks",)),
        Form("covid_treatment", ("rx_yn",), ("rx_yn",), events=(BASELINE,)),
    ]


def test_split_forms_keeps_only_rows_with_answers(spark):
    rows = [
        *(make_row(f"kept {age!r}", age=age) for age in ("0", " ", "NA")),
        make_row("blank", age=""),
        make_row("ticked", race___1="1", remarks="hello", intake_complete="0"),
        make_row("treated", rx_yn="1"),
        make_row("treated later", "followup_1_arm_1", rx_yn="1"),
    ]
    export = make_export(spark, rows, COLUMNS)
    adult_tables = split_forms(export, plan_forms(FIELDS, export.columns))
    assert adult_tables["intake"].columns == [*ID_COLUMNS, "age", "race___1", FORM]
    assert_rows(adult_tables["intake"], [("0",), (" ",), ("NA",)], "age")
    assert_rows(
        adult_tables["covid_treatment"], [("treated", "covid_treatment")], RECORD, FORM
    )

    pediatric_tables = split_forms(
        export, plan_forms(FIELDS, export.columns, PEDIATRIC)
    )
    assert list(pediatric_tables) == ["intake", "consent_options", "covid_treatment"]
    assert ("ticked", "0") in collect_multiset(
        pediatric_tables["intake"], RECORD, "intake_complete"
    )


@pytest.mark.parametrize("cohort", [ADULT, PEDIATRIC], ids=lambda cohort: cohort.name)
def test_join_based_planning_matches_single_export_planning(
    spark, rough_tables, cohort
):
    study = Study(spark, rough_tables)
    columns_df = build_column_table(
        spark, {cohort.name: study.export(cohort)}, "cohort"
    )
    planned_df = form_columns(
        study.dictionary(cohort), columns_df, "cohort", ("pediatric",)
    )
    expected = [
        (f.name, c, c in f.checks) for f in study.forms(cohort) for c in f.columns
    ]
    assert_rows(
        planned_df.filter("kind <> 'id'"), expected, FORM, "column_name", "is_check"
    )


def test_stack_and_unstack_round_trips_form_table(spark):
    export = make_export(
        spark,
        [make_row("a", age="1", race___1="", rx_yn="1"), make_row("b")],
        COLUMNS[::-1],
    )
    forms = plan_forms(FIELDS, export.columns)
    for form in forms:
        expected = extract_form_table(export, form)
        assert (
            unstack_form(stack_forms(export, forms), form).collect()
            == expected.collect()
        )


@pytest.mark.parametrize(
    ("first", "second", "passed"),
    [
        ((None, None), (None, None), False),
        (("labs", "1"), ("diary", "1"), False),
        (("labs", "1"), ("labs", "01"), True),
        ((None, None), (None, ""), True),
    ],
)
def test_key_includes_repeat_instance_but_not_instrument(spark, first, second, passed):
    rows = [make_row("a", BASELINE, *repeat, age="1") for repeat in (first, second)]
    export = make_export(spark, rows, COLUMNS)
    audit = audit_keys(export, plan_forms(FIELDS, export.columns))
    assert_rows(
        audit, [("intake", 2, 1 + passed, passed), ("covid_treatment", 0, 0, True)]
    )


def test_detects_duplicate_keys_without_repeat_columns(spark):
    rows = [
        ("a", "e", "1", "x"),
        ("a", "e", "1", ""),
        ("a", "e", "1", None),
        ("b", "e", "1", ""),
    ]
    export = make_string_df(spark, [RECORD, EVENT, "same", "other"], rows)
    forms = [Form("f", ("same", "other"), ("same", "other"))]
    assert_rows(
        describe_duplicate_keys(export, forms), [("f", "a", "e", 3, 1, "other")]
    )
    with pytest.raises(RepeatedKeyError, match=r"in f \(2 too many\)"):
        require_unique_keys(export, forms)


@pytest.mark.parametrize("n_forms", [1, 20])
def test_handles_wide_export_with_2000_columns(spark, tmp_path, n_forms):
    columns = [f"q{i:04d}" for i in range(2000)]
    rows = [make_row("a", q0000="1", q1999="2"), make_row("b", q1000="")]
    make_export(spark, rows, columns).coalesce(1).write.parquet(str(tmp_path / "wide"))
    export = spark.read.parquet(str(tmp_path / "wide"))
    forms = plan_forms(
        [Field(name, f"f{i % n_forms}") for i, name in enumerate(columns)],
        export.columns,
    )
    expected = [("q0000=1|q1999=2",)] if n_forms == 1 else [("q0000=1",), ("q1999=2",)]
    assert_rows(render_answers(stack_forms(export, forms)), expected, "cells")
    require_unique_keys(export, forms)
