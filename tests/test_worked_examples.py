"""Tests for reports on a small synthetic study, using hand-computed expected rows."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formloom.names import BASELINE, EVENT, FORM, RECORD
from formloom.queries import cohort, deliveries, followup, forms, lake, snapshots
from tests.support import assert_rows, get_data_dir, make_row

ANN = "PT10412-1"
BOB = "PT10412-2"
CAT = "PT10977-3"
DAN = "PT10977-4"
ENROLLED = "enrollment_arm_1"
FIRST = "followup_1_arm_1"

ADULTS = [
    make_row(
        ANN,
        ENROLLED,
        age_years="30",
        biosex="1",
        infect_yn="1",
        acute_yn="1",
        zip_code="02139",
        never_smoked="0",
        index_dty="21",
        index_dtm="May",
    ),
    make_row(ANN, vacc_vaccyn="1", sym_fog="2", sym_cough="98", visit_dt="2021-06-11"),
    *[make_row(ANN, FIRST, sym_fog="0", visit_dt="2021-02-30")] * 2,
    make_row(
        BOB, ENROLLED, age_years="40", infect_yn="1", acute_yn="1", zip_code="021"
    ),
    make_row(BOB, ENROLLED, age_years="34"),
    make_row(BOB, vacc_vaccyn="9", sym_fog="1.0"),
    make_row(CAT, ENROLLED, race___1="1", zip_code="2139"),
    make_row(DAN, "party", vacc_vaccyn=" "),
]
AGES = [(ANN, "30"), (BOB, "40"), (BOB, "34")]
VACCINE_ANSWERS = [(ANN, "1"), (BOB, "9"), (DAN, " ")]
FIELDS = [
    ("adult", "vacc_vaccyn", "vaccine_status", "yesno", None),
    ("adult", "age_years", "demographics", "text", None),
    ("adult", "biosex", "demographics", "radio", "0, Male | 1, Female, cis | junk"),
    ("adult", "race", "demographics", "checkbox", None),
    ("adult", "staff_comment", "comments", "notes", None),
    ("pediatric", "assent", "assent_options", "checkbox", None),
]
EVENT_FORMS = [
    (ENROLLED, "demographics"),
    (BASELINE, "vaccine_status"),
    (FIRST, "vaccine_status"),
]
FILE_SIZES = {
    "w/STUDYAdult_Data_202512.10/redcap_data.tsv": 1,
    "w/STUDYAdult_Data_202512.2/redcap_data.tsv": 1,
    "w/STUDYAdult_Data_202512.2/deep/STUDY_DataDictionary_1.csv": 1,
    "w/STUDYAdult_Data_202512.2/STUDY_eventmap_1.csv": 1,
    "w/STUDYAdult_Data_2024.03.1/redcap_data.tsv": 1,
    "w/STUDYAdult_Data_209901.zip": 1,
    "w/DM/adult/20240306/core.parquet": 5,
    "w/DM/adult/20240306/snapshot.json": 9,
    "w/DM/adult_20240306/notes.txt": 1,
    "w/DM/adult_20251206/formds_list_visit.parquet/part-0": 7,
    "w/DM/adult_20251206/formds_list_visit.parquet/_SUCCESS": 0,
    "w/DM/adult_20251206/snapshot.json": 0,
    "w/DM/20260101/scratch/old.parquet": 1,
}
REQUESTS = [
    ("w", "Adult", "20251206", None),
    ("w", "adult", "20240306", False),
    ("w", "adult", "20240306", True),
    ("w", "adult", "20990101", False),
    ("w", "adult", None, False),
    ("w", "PED", None, False),
    ("bare", "cong", "20251206", False),
    ("w", " adult", "20251206", False),
]
FILE_CONTENTS = {
    "in/r/STUDY_DataDictionary_1.csv": 'field_name,Form_Name\r\n\r\nshort\r\nNA,"a,""b"""\r\n',
    "in/r/STUDY_DataDictionary_2.csv": "﻿Variable / Field Name,Branching Logic (if...)\nx,y\n",
    "in/r/STUDY_eventmap_1.csv": "form,unique_event_name\na,e\nb,e\nb,e\nc,\n,e\nd,e,extra\n",
}


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Return a query runner for the study. Its tables use the full schemas and are mostly null."""

    def make_numbered_rows(index_column: str, columns: str, rows) -> list[dict]:
        return [
            {index_column: i, **dict(zip(columns.split(), row))}
            for i, row in enumerate(rows, 1)
        ]

    field_columns = (
        "cohort field_name form_name field_type select_choices_or_calculations"
    )
    tables = {
        "adult_export": ADULTS,
        "adult_export_prior": [
            make_row(
                ANN,
                infect_yn="0",
                acute_yn="1",
                vacc_vaccyn="0",
                vaccine_status_complete="2",
            ),
            make_row(CAT, vaccine_status_complete="0"),
            make_row("left"),
        ],
        "pediatric_export": [
            make_row(
                "kid 1",
                caregiver_record_id=ANN,
                infect_yn="1",
                vaccine_status_complete="0",
            ),
            make_row("kid 2", caregiver_record_id=ANN),
            make_row("kid 3", caregiver_record_id=ANN.lower()),
        ],
        "pregnancy_export": [],
        "data_dictionary": make_numbered_rows("line_no", field_columns, FIELDS),
        "event_map": make_numbered_rows(
            "line_no",
            "cohort unique_event_name form",
            (("adult", *x) for x in EVENT_FORMS),
        ),
        "zip_lookup": make_numbered_rows("line_no", "zip state", [("2139", "MA")]),
        "lake_files": [
            {"file_path": path, "size_bytes": size} for path, size in FILE_SIZES.items()
        ],
        "load_requests": make_numbered_rows(
            "request_id", "workspace cohort dt recompile", REQUESTS
        ),
        "file_texts": [
            {"file_path": path, "file_text": text}
            for path, text in FILE_CONTENTS.items()
        ],
    }
    folder = tmp_path_factory.mktemp("study")
    for name, rows in tables.items():
        schema = pq.read_schema(f"{get_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return lambda query: query(spark, str(folder))


def test_release_selection_sorts_lexicographically_and_falls_back_to_last(ask):
    latest = "STUDYAdult_Data_202512.2"
    march = "STUDYAdult_Data_2024.03.1"
    expected = [
        (1, latest, False),
        (2, march, False),
        (3, march, False),
        (4, latest, True),
        (7, None, True),
    ]
    assert_rows(ask(lake.select_release).drop("cohort"), expected)


def test_cohort_snapshot_takes_precedence_over_shared_date_folders(ask):
    flat = "w/DM/adult_20251206"
    nested = "w/DM/adult/20240306"
    paths = [flat, nested, nested, None, flat, "w/DM/20260101", None]
    assert_rows(
        ask(lake.select_snapshot), enumerate(paths, 1), "request_id", "snapshot_path"
    )


def test_dataset_listing_aggregates_files_and_treats_empty_marker_as_incomplete(ask):
    expected = [
        ("w/DM/adult/20240306", "20240306", "table", "core", 1, 5, True),
        ("w/DM/adult_20251206", "20251206", "form", "visit", 2, 7, False),
    ]
    assert_rows(ask(lake.list_snapshot_datasets), expected)


def test_load_requests_use_first_matching_rule(ask):
    expected = [
        (1, "build", "w/STUDYAdult_Data_202512.2"),
        (2, "load", "w/DM/adult/20240306"),
        (3, "missing_files", "w/STUDYAdult_Data_2024.03.1"),
        (4, "build", "w/STUDYAdult_Data_202512.2"),
        (5, "bad_date", None),
        (6, "bad_date", None),
        (7, "missing_files", "bare"),
        (8, "unknown_cohort", None),
    ]
    assert_rows(ask(lake.plan_load_requests), expected)


def test_normalizes_api_and_label_headers_to_dotted_names(ask):
    expected = [
        (2, 1, "api", "vr.name", "NA"),
        (2, 2, "api", "Form.Name", 'a,"b"'),
        (1, 1, "label", "vr.name", "x"),
        (1, 2, "label", "branching.logic", "y"),
    ]
    assert_rows(ask(deliveries.read_dictionary_files).drop("file_path"), expected)


def test_duplicate_event_map_row_disqualifies_form(ask):
    expected = [("a", 1, 1, True), ("b", 2, 1, False), ("c", 1, 0, True)]
    assert_rows(ask(deliveries.read_event_map_files).drop("file_path"), expected)


def test_forms_are_listed_in_dictionary_order(ask):
    expected = [
        ("adult", "vaccine_status", 1, 1, True, 2, None),
        ("adult", "demographics", 2, 3, True, 1, 1),
        ("adult", "comments", 3, 0, False, 0, None),
        ("pediatric", "assent_options", 1, 1, True, 0, None),
    ]
    assert_rows(ask(forms.list_forms), expected)


def test_cohort_union_keeps_status_only_rows_only_for_pediatric_cohort(ask):
    expected = [
        ("adult", "20240306", ANN, "0", None),
        *(
            ("adult", "20251206", record, answer, None)
            for record, answer in VACCINE_ANSWERS
        ),
        ("pediatric", "20251206", "kid 1", None, "0"),
    ]
    columns = "cohort", "dt", RECORD, "vacc_vaccyn", "vaccine_status_complete"
    assert_rows(ask(forms.stack_cohort_forms), expected, *columns)


def test_long_format_includes_dictionary_fields_except_checkboxes(ask):
    expected = [
        *((record, "demographics", "text", age) for record, age in AGES),
        *(
            (record, "vaccine_status", "yesno", answer)
            for record, answer in VACCINE_ANSWERS
        ),
        (ANN, "demographics", "radio", "1"),
    ]
    assert_rows(ask(forms.answers_long), expected, RECORD, FORM, "field_type", "answer")


def test_pivots_answers_by_event(ask):
    answers = [
        (ANN, "sym_fog", "2", "0"),
        (ANN, "sym_cough", "98", None),
        (BOB, "sym_fog", "1.0", None),
    ]
    assert_rows(
        ask(forms.pivot_answers_by_event), [(*row, *[None] * 11) for row in answers]
    )


def test_quarantines_all_conflicting_rows_with_duplicate_key(ask):
    common_values = ("demographics", BOB, ENROLLED, None, None, "repeated_key")
    assert_rows(
        ask(snapshots.quarantined_rows),
        [(*common_values, f"age_years={age}") for age in (34, 40)],
    )


def test_baseline_characteristics_use_max_age_per_record(ask):
    age_stats = (2, 35.0, 50**0.5, 35.0)
    expected = [
        ("Acute Infected", 2, *age_stats, 1, 1, 1),
        ("Unknown", 2, 0, None, None, None, 0, 0, 0),
        ("Overall", 4, *age_stats, 1, 1, 1),
    ]
    assert_rows(ask(cohort.baseline_characteristics), expected)


def test_region_lookup_matches_zip_prefix_but_not_unpadded_zip_code(ask):
    expected = [("Northeast: New England", 2, 1, 1, 1.0), ("Other", 2, 0, 0, None)]
    assert_rows(ask(cohort.vaccination_by_region), expected)


def test_symptom_prevalence_excludes_unsure_and_treats_unknown_codes_as_negative(ask):
    expected = [(BASELINE, "sym_fog", 2, 1, 0.5), (FIRST, "sym_fog", 1, 0, 0.0)]
    assert_rows(
        ask(cohort.symptom_prevalence), [("Acute Infected", *row) for row in expected]
    )


def test_caregiver_join_requires_exact_id_match(ask):
    expected = [
        ("kid 1", "1", ANN, True, "Acute Infected", 1),
        ("kid 2", None, ANN, True, "Acute Infected", 1),
        ("kid 3", None, ANN.lower(), False, None, None),
    ]
    assert_rows(ask(cohort.children_with_caregivers), expected)


def test_study_group_changes_include_reassigned_added_and_removed_records(ask):
    expected = [
        ("Acute Uninfected", "Acute Infected", 1, 1),
        ("Absent", "Acute Infected", 1, 0),
        ("Unknown", "Unknown", 1, 0),
        ("Absent", "Unknown", 1, 0),
        ("Unknown", "Absent", 1, 0),
    ]
    assert_rows(ask(cohort.study_group_changes), expected)


def test_unparseable_month_defaults_to_june_and_invalid_date_is_null(ask):
    imputed_date = date(2021, 6, 1)
    expected = [
        (ANN, BASELINE, imputed_date, 10, 1),
        (ANN, FIRST, imputed_date, None, 0),
        (BOB, BASELINE, None, None, 0),
    ]
    columns = RECORD, EVENT, "index_date", "days_since_index", "n_symptoms"
    assert_rows(ask(followup.analysis_visit_table), expected, *columns)
