"""Generate perturbed copies of the study tables with schema-valid edge cases.

All edge-case values and paths in this module are synthetic test data.
"""

from __future__ import annotations

import datetime
import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from formloom.names import EVENT, INSTANCE, INSTRUMENT, RECORD, get_data_columns

EXPORTS = ("adult_export", "adult_export_prior", "pediatric_export", "pregnancy_export")
SCALED_TABLES = (
    *EXPORTS,
    "adult_increments",
    "lake_files",
    "load_requests",
    "file_texts",
    "imputed_visits",
)
FIXED_TABLES = ("data_dictionary", "event_map", "zip_lookup")

_EDGE_CASE_VALUES = (
    *(
        None,
        None,
        "",
        "",
        " ",
        "NA",
        "NaN",
        "Infinity",
        "0",
        "1",
        "2",
        "01",
        "1.0",
        "1\n",
        "+1",
    ),
    *(
        "-88",
        "-0",
        "98",
        "9",
        "10",
        "1e1",
        "6d",
        ".5",
        "12.5",
        "007",
        "99999999999999999999",
    ),
    *(
        "2021",
        "21 ",
        "\t2022",
        "2023-02-29",
        "2024-02-29",
        "2024-1-5",
        "2024-01-05 ",
        "021",
    ),
    *('say "hi"', "a\tb", "a\r\nb", "a\\", "a|b=c", "٣", "\U0001f600", "～", "#1"),
)
_EDGE_CASE_PATHS = (
    "loose.txt",
    "odd/redcap_data.tsv",
    "odd/a/STUDY_DataDictionary_.csv",
    "odd/STUDY_eventmap_.csv",
    "odd/STUDYAdult_Data_202512.zip",
    "odd/DM/7/snapshot.json",
    "odd/DM/7/.parquet",
    "odd/DM/20251206/core.parquet/snapshot.json",
    "odd/DM/adult_20251206/snapshot.json",
    "odd/DM/adult_20251206/formds_list_.parquet/part-0",
    "odd/DM/pediatric/notes.txt",
    "odd/DM/pregnancy",
    "odd/DM/pregnancy_8/formds_list_formds_list_a.parquet.parquet",
    "odd2/STUDYAdult_Data_1202512/redcap_data.tsv",
    "odd2/STUDYAdult_Data_2025.12.202401/x",
    "odd2/STUDYAdult_Data_z/redcap_data.tsv",
    "odd2/STUDYAdult_Data_z/STUDY_DataDictionary_eventmap_.csv",
)


def write_perturbed_tables(source_dir: str, target_dir: Path, seed: int) -> None:
    rng = random.Random(seed)
    for name in (*SCALED_TABLES, *FIXED_TABLES):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        perturb = (
            _perturb_export if name in EXPORTS else _PERTURBATIONS_BY_TABLE.get(name)
        )
        if perturb:
            table = pa.Table.from_pylist(
                list(perturb(table.to_pylist(), rng)), table.schema
            )
        pq.write_table(table, target_dir / f"{name}.parquet")


def write_empty_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the metadata tables and write all other study tables with zero rows."""
    for name in (*SCALED_TABLES, *FIXED_TABLES):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name in FIXED_TABLES else table[:0], target_dir / f"{name}.parquet"
        )


def _corrupt_row(
    row: dict, columns: list[str], chance: random.Random, rate: float
) -> dict:
    sampled_columns = (
        c for c in columns if chance.random() < (rate if row[c] else rate / 50)
    )
    return row | {name: chance.choice(_EDGE_CASE_VALUES) for name in sampled_columns}


def _perturb_export(rows: list[dict], chance: random.Random) -> Iterator[dict]:
    columns = [name for name in rows[0] if name not in (RECORD, EVENT)]
    for row in rows:
        row = _corrupt_row(row, columns, chance, 0.04)
        yield row
        if chance.random() < 0.1:
            other = chance.choice(rows)
            nulls_as_empty = {name: row[name] or "" for name in get_data_columns(row)}
            yield row | chance.choice(
                [
                    {},
                    nulls_as_empty,
                    {EVENT: other[EVENT]},
                    {RECORD: other[RECORD]},
                    {RECORD: "PT"},
                ]
            )
        if chance.random() < 0.03:
            yield _corrupt_row(row, columns, chance, 0.3)
    yield rows[0] | {RECORD: "", EVENT: ""}


def _perturb_increments(rows: list[dict], chance: random.Random) -> Iterator[dict]:
    columns = [INSTRUMENT, INSTANCE, "vacc_vaccyn", "severity", "rx_yn"]
    yield from rows
    for change_id, row in enumerate(chance.sample(rows, 40), 10**9):
        conflicting_change = _corrupt_row(row, columns, chance, 0.2) | {
            "change_id": change_id,
            "change_kind": chance.choice(["upsert", "delete", "DELETE"]),
            "saved_at": row["saved_at"]
            + datetime.timedelta(days=chance.choice([-1, 0, 1])),
        }
        yield from [conflicting_change] * chance.choice([1, 3])


def _perturb_dictionary(rows: list[dict], chance: random.Random) -> Iterator[dict]:
    overrides = {
        "sym_fog": {"field_type": "notes"},
        "hx_kidney": {"form_name": None},
        "rx_care": {"field_type": None},
        "education": {"select_choices_or_calculations": "1,a| 1 ,b|none|, blank|2,"},
        "referral": {"select_choices_or_calculations": None},
        "age_years": {"text_validation_min": "adult", "text_validation_max": "70.5"},
        "sleep_hours": {"form_name": "sleep [it's] 100% é"},
    }
    yield from (row | overrides.get(row["field_name"], {}) for row in reversed(rows))
    duplicates = [
        row for row in rows if row["field_name"] in ("qol_q1", "insurance", "sym_fog")
    ]
    for line_no, row in enumerate(duplicates, 10**6):
        yield row | {"line_no": line_no, "form_name": "vitals"}


def _perturb_zip_lookup(rows: list[dict], chance: random.Random) -> Iterator[dict]:
    return (
        _corrupt_row(row, ["zip", "state"], chance, 0.002) for row in reversed(rows)
    )


def _perturb_lake_files(rows: list[dict], chance: random.Random) -> Iterator[dict]:
    yield from rows
    for path in _EDGE_CASE_PATHS:
        yield chance.choice(rows) | {"file_path": path, "size_bytes": 1}


def _perturb_load_requests(rows: list[dict], chance: random.Random) -> Iterator[dict]:
    yield from rows
    for request_id in range(10**9, 10**9 + 400):
        yield {
            "request_id": request_id,
            "workspace": chance.choice(["odd", "odd2", "loose.txt", ""]),
            "cohort": chance.choice(
                ["ADULT", "ped", "Cong", "pregnancy", " adult", None]
            ),
            "dt": chance.choice(
                ["20251206", "20240101", "19990101", "7", "20251206\n", "", None]
            ),
            "recompile": chance.choice([True, False, None]),
        }


_PERTURBATIONS_BY_TABLE = {
    "adult_increments": _perturb_increments,
    "data_dictionary": _perturb_dictionary,
    "zip_lookup": _perturb_zip_lookup,
    "lake_files": _perturb_lake_files,
    "load_requests": _perturb_load_requests,
}
