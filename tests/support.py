"""Shared test helpers."""

from __future__ import annotations

import io
import math
import os
from collections import Counter
from contextlib import redirect_stdout
from dataclasses import astuple
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from formloom.functions.cells import quote_identifier
from formloom.names import (
    BASELINE,
    EVENT,
    FORM,
    ID_COLUMNS,
    INSTANCE,
    INSTRUMENT,
    RECORD,
)
from formloom.operators.tables import create_local_table

_DICTIONARY_COLUMNS = (
    "field_name",
    "form_name",
    "field_type",
    "select_choices_or_calculations",
    "text_validation_type",
    "text_validation_min",
    "text_validation_max",
    "branching_logic",
    "required_field",
)


def get_data_dir(name: str) -> str:
    """Return the directory of a test dataset, such as 'sf0.001'."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def make_row(record, event=BASELINE, instrument=None, instance=None, **cells) -> dict:
    """Build an export row for `make_export`."""
    return {
        RECORD: record,
        EVENT: event,
        INSTRUMENT: instrument,
        INSTANCE: instance,
        **cells,
    }


def make_string_df(spark: SparkSession, columns, rows) -> DataFrame:
    """Create a DataFrame of string columns from tuples."""
    return create_local_table(
        spark, rows, ", ".join(f"{quote_identifier(name)} string" for name in columns)
    )


def make_export(spark: SparkSession, rows: list[dict], extra_columns=()) -> DataFrame:
    """Create an export DataFrame with the ID columns, `extra_columns` and all columns in `rows`."""
    columns = list(
        dict.fromkeys(
            [*ID_COLUMNS, *extra_columns, *(name for r in rows for name in r)]
        )
    )
    return make_string_df(spark, columns, [tuple(map(r.get, columns)) for r in rows])


def make_dictionary(spark: SparkSession, **forms: str) -> DataFrame:
    """Create a data dictionary from field specs such as `demographics="age race:checkbox"`."""
    rows = [
        (name, form, field_type or "text")
        for form, fields in forms.items()
        for name, _, field_type in (field.partition(":") for field in fields.split())
    ]
    return make_string_df(spark, ["field_name", "form_name", "field_type"], rows)


def write_study_tables(
    spark: SparkSession, data_dir: Path, rows: list[dict], extra_columns=(), fields=()
) -> str:
    """Write an adult export, data dictionary and event map, and return their directory.

    Each form appears once in the event map.
    """
    make_export(spark, rows, extra_columns).write.parquet(
        str(data_dir / "adult_export.parquet")
    )
    dictionary = [
        dict(zip(_DICTIONARY_COLUMNS, astuple(field), strict=True)) for field in fields
    ]
    event_map = [{FORM: form} for form in {field.form for field in fields}]
    for name, entries in (("data_dictionary", dictionary), ("event_map", event_map)):
        table = pd.DataFrame(entries).assign(cohort="adult").astype("string")
        table.reset_index(names="line_no").to_parquet(data_dir / f"{name}.parquet")
    return str(data_dir)


def get_physical_plan(table: DataFrame) -> str:
    """Return the physical plan as text. After `collect`, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        table.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def count_shuffled_rows(table: DataFrame) -> int:
    """Count the shuffle records written by the DataFrame's last `collect`."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = [node.children().apply(n) for n in range(node.children().size())]
        subplans = [node.plan()] if node.nodeName().endswith("QueryStage") else children
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_shuffle_records, subplans)
        )

    return sum_shuffle_records(
        table._jdf.queryExecution().executedPlan().executedPlan()
    )


def collect_multiset(table: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (table.select(*columns) if columns else table).collect()))


def assert_rows(table: DataFrame, expected, *columns: str) -> None:
    assert collect_multiset(table, *columns) == Counter(expected)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each Parquet table in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = _cast_timestamps_to_utc(actual), _cast_timestamps_to_utc(
        expected
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [(f.name, "ascending") for f in sorted(actual.schema, key=_is_float)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        if actual[field.name].equals(expected[field.name]):
            continue
        pairs = zip(
            actual[field.name].to_pylist(),
            expected[field.name].to_pylist(),
            strict=True,
        )
        for i, (left, right) in enumerate(pairs):
            is_close = (
                _is_float(field)
                and None not in (left, right)
                and math.isclose(left, right)
            )
            assert is_close or left == right, [
                t.take([i]).to_pylist() for t in (actual, expected)
            ]


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    utc = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(utc) if pa.types.is_timestamp(f.type) else f for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _is_float(field: pa.Field) -> bool:
    return pa.types.is_floating(field.type)
