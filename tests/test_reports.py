"""Tests for reshaping and data quality reports, using hand-computed expected results."""

from __future__ import annotations

from formloom.names import BASELINE, FORM, RECORD
from formloom.operators import monitoring, profiling, reshape
from formloom.operators.linkage import link_records
from formloom.operators.validation import find_invalid_answers
from formloom.plans.dictionary import Field
from formloom.plans.forms import describe_forms
from tests.support import assert_rows, make_export, make_row, make_string_df


def test_checked_options_preserve_export_order_and_negative_codes(spark):
    rows = [
        make_row("a", race___2="1", race____88="1", race___1="1", racer___1="1"),
        make_row("b", race___2="0", race____88="1.0", racer___1="1"),
    ]
    checked_df = reshape.collect_checked_options(
        make_export(spark, rows), [Field("race", type="checkbox")]
    )
    assert_rows(checked_df, [("a", 3, "2,-88,1")], RECORD, "n_selected", "codes")


def test_latest_instance_uses_numeric_order_and_allows_missing_answer(spark):
    instances = {"01": "1", "1": "2", "9": "3", "10": "", " 11": "4"}
    rows = [
        make_row("a", BASELINE, "diary", instance, pain=pain)
        for instance, pain in instances.items()
    ]
    latest_df = reshape.latest_instances(make_export(spark, rows), {"diary": "pain"})
    assert_rows(latest_df, [("a", BASELINE, "diary", 3, 10, None)])


def test_validation_reports_first_failed_rule_and_uses_inclusive_bounds(spark):
    fields = [
        Field("age", validation="integer", minimum="18", maximum="110"),
        Field(
            "code",
            type="radio",
            choices="1, One | 500, Many",
            validation="number",
            maximum="9",
        ),
    ]
    rows = [
        make_row("a", age=age) for age in ("17", "18", "110", "111", "40.0", " ", "")
    ]
    rows += [make_row("a", code=code) for code in ("1", "x", "500")]
    expected = dict.fromkeys(["17", "111", "500"], "out_of_range") | {
        "x": "unlisted_code"
    }
    expected |= dict.fromkeys(["40.0", " "], "bad_format")
    invalid_df = find_invalid_answers(make_export(spark, rows), fields)
    assert_rows(invalid_df, expected.items(), "answer", "problem")


def test_profile_distinguishes_null_from_blank_and_breaks_ties_by_code_point(spark):
    values = [None, "", "", "", "9", "10", "\U0001f600"]
    df = make_string_df(spark, ["mixed", "unused"], [(value, None) for value in values])
    expected = [
        ("mixed", 1, 3, 3, 3, 2, "10", 1),
        ("unused", 7, 0, 0, 0, None, None, 0),
    ]
    assert_rows(profiling.profile_columns(df), expected)


def test_reports_dropped_rows_and_dictionary_drift(spark):
    fields = [
        Field("rx_yn", "covid_treatment"),
        Field("drug", "covid_treatment", "checkbox"),
        Field("remark", "covid_treatment", "notes"),
        Field("dose", "covid_treatment"),
        Field("orphan"),
    ]
    rows = [
        make_row(
            "kept", rx_yn="1", drug___1="1", flag="x", covid_treatment_complete="2"
        ),
        make_row("late", "followup", rx_yn="1", drug___1="1"),
        *[make_row("ticked", drug___1="1", remark="hello")] * 2,
        make_row("noted", drug___1="0", remark="hello", orphan=""),
    ]
    export_df = make_export(spark, rows)
    dropped_counts_df = monitoring.count_dropped_rows(
        export_df, describe_forms(fields, export_df.columns)
    )
    expected = [("wrong_event", 1, 1), ("checkbox_only", 2, 1), ("notes_only", 1, 1)]
    assert_rows(dropped_counts_df, expected, "reason", "n_rows", "n_records")
    assert_rows(
        profiling.dictionary_drift(export_df, fields),
        [
            ("dose", "not_exported", None),
            ("flag", "not_in_dictionary", 1),
            ("orphan", "no_form", 0),
        ],
    )


def test_form_completion_uses_highest_valid_status_per_record(spark):
    statuses = [
        ("a", "0"),
        ("a", "2"),
        ("b", "0"),
        ("b", "9"),
        ("c", "0,1"),
        ("d", None),
    ]
    rows = [
        make_row(record, due_complete=status, other_complete="2")
        for record, status in statuses
    ]
    event_map_df = make_string_df(
        spark, ["unique_event_name", FORM], [(BASELINE, "due")] * 2
    )
    completion_df = monitoring.form_completion(make_export(spark, rows), event_map_df)
    assert_rows(completion_df, [("", BASELINE, "due", 4, 1, 0, 1, 2, 0.25)])


def test_record_linkage_handles_cycles_and_ignores_unknown_ids(spark):
    cyclic_links = {
        "PT10002-b": "PT10001-a",
        "PT10001-a": "PT10002-c",
        "PT10002-c": "PT10002-b",
    }
    ignored_links = {"x": "unknown", "y": "unknown", "z": "z"}
    rows = [
        make_row(record, earlier=linked_id)
        for record, linked_id in (cyclic_links | ignored_links).items()
    ]
    expected = [(record, "PT10001-a", 3, 2) for record in cyclic_links]
    expected += [(record, record, 1, 1) for record in ignored_links]
    assert_rows(link_records(make_export(spark, rows), "earlier"), expected)
