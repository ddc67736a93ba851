"""Test that text written by Python's csv module round-trips exactly, regardless of input splits."""

from __future__ import annotations

import csv
import io
import random

import pytest

from formloom.operators import file_texts
from formloom.sources.delimited import read_delimited, read_in_order, write_delimited
from tests.support import assert_rows, count_shuffled_rows, make_string_df

HEADER = ["record_id", "odd name.1", "notes"]
# Synthetic fragments that CSV readers often trim, coerce or misparse.
CELL_FRAGMENTS = [
    "007",
    " ",
    "NA",
    "null",
    "#",
    '"',
    '""',
    "\\",
    "\t",
    ",",
    "\n",
    "\n\n",
    "\r\n",
    "é",
    "x",
]


@pytest.fixture(params=["128MB", "700"], ids=["one split", "many splits"])
def any_splits(request, configure):
    configure({"spark.sql.files.maxPartitionBytes": request.param})


def make_edge_case_rows(n_rows: int) -> list[tuple]:
    rng = random.Random(1)
    rows = [
        tuple(
            "".join(rng.choices(CELL_FRAGMENTS, k=rng.randrange(4))) or None
            for _ in HEADER
        )
        for _ in range(n_rows)
    ]
    long_cell = 'looks\tlike\ta row\nwith "quotes",and,commas\n' * 700
    return [*rows, (None, None, None), tuple(HEADER), ("long", long_cell, "\r")]


def to_delimited_text(rows, separator="\t", line_end="\n") -> str:
    lines = []
    for cells in (HEADER, *rows):
        csv.writer(buffer := io.StringIO(), delimiter=separator).writerow(cells)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(lines)


def write(path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize(
    ("separator", "line_end", "start"),
    [("\t", "\n", ""), (",", "\r\n", "\N{BYTE ORDER MARK}")],
)
def test_read_preserves_all_values(
    spark, tmp_path, any_splits, separator, line_end, start
):
    rows = make_edge_case_rows(400)
    path = write(
        tmp_path / "export [1].txt",
        start + to_delimited_text(rows, separator, line_end) + line_end,
    )
    df = read_delimited(spark, path, separator)
    assert df.columns == HEADER
    assert_rows(df, rows)


def test_multi_partition_write_round_trips(spark, tmp_path, any_splits):
    rows = make_edge_case_rows(200)
    path = str(tmp_path / "export.tsv")
    write_delimited(make_string_df(spark, HEADER, rows).repartition(3), path, "\t")
    assert_rows(read_delimited(spark, path, "\t"), rows)


@pytest.mark.parametrize("text", ["a,b", "a,b\n", "\na,b\n\n"])
def test_header_only_file_returns_no_rows(spark, tmp_path, text):
    df = read_delimited(spark, write(tmp_path / "f.csv", text))
    assert (df.columns, df.collect()) == (["a", "b"], [])


@pytest.mark.parametrize("second_part", ["a,b\n1\n", "a,b\n1,2,3\n", "b,a\n1,2\n"])
def test_rejects_malformed_rows_and_mismatched_headers(spark, tmp_path, second_part):
    write(tmp_path / "f.csv" / "part-0", "a,b\n1,2\n")
    write(tmp_path / "f.csv" / "part-1", second_part)
    df = read_delimited(spark, str(tmp_path / "f.csv"))
    with pytest.raises(Exception, match="MALFORMED|header"):
        df.select("a").collect()


@pytest.mark.parametrize(
    ("header", "lines", "rows"),
    [
        ("a,b\n", '1,5\'10"\n"x\n",y"\n', [("1", "5'10\""), ("x\n", 'y"')]),
        ("a,b\n", "1,1\r\n2,\r\n", [("1", "1"), ("2", None)]),
        ("a,b\r\n", "1,1\n2,\n", [("1", "1"), ("2", None)]),
        ("\na,b\r\n", '1,"\r"\r\n', [("1", "\r")]),
    ],
)
def test_parses_bare_quotes_and_mixed_newlines(
    spark, tmp_path, any_splits, header, lines, rows
):
    assert_rows(
        read_delimited(spark, write(tmp_path / "f.csv", header + lines * 201)),
        rows * 201,
    )


@pytest.mark.parametrize("later", ["", '3,"a later cell"\n'])
def test_unclosed_quote_fails_before_reading_rows(spark, tmp_path, any_splits, later):
    path = write(tmp_path / "f.csv", 'a,b\n1,"never closed\n' + "2,x\n" * 1000 + later)
    with pytest.raises(ValueError, match="broken quoting"):
        read_delimited(spark, path)


def test_short_metadata_rows_are_padded_with_a_warning(spark, tmp_path, caplog):
    read_in_order(spark, write(tmp_path / "whole.csv", "a,b,c\n1,,\n"))
    assert "short row" not in caplog.text
    df = read_in_order(spark, write(tmp_path / "f.csv", "a,b,c\n1,2\r\n3\n4,,6\r\n"))
    assert df.collect() == [("1", "2", None), ("3", None, None), ("4", None, "6")]
    assert "padding 2 short row(s)" in caplog.text


def test_read_fails_if_splits_change_after_opening(spark, tmp_path, configure):
    df = read_delimited(spark, write(tmp_path / "f.csv", "a\n" + '"x\ny\nz"\n' * 300))
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    with pytest.raises(Exception, match="open the file again"):
        df.collect()


@pytest.mark.parametrize(
    ("text", "message"), [("", "empty"), ("\n", "no header"), ("a,A", "repeats")]
)
def test_rejects_invalid_header(spark, tmp_path, text, message):
    with pytest.raises(ValueError, match=message):
        read_delimited(spark, write(tmp_path / "f.csv", text))


def test_preserves_multiline_cells_and_shuffles_only_cross_split_rows(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "101",
        }
    )
    rows = [(str(n), None, f"see\n{n}\tpasted\trow\nabove") for n in range(5000)]
    text = to_delimited_text(rows)
    df = read_delimited(spark, write(tmp_path / "f", text), "\t")
    assert_rows(df, rows)
    assert 0 < count_shuffled_rows(df) <= 2 * len(text) // 20000


def test_read_in_order_preserves_row_order_across_part_files(spark, tmp_path):
    write(tmp_path / "f.csv" / "part-1", "a\n2\n3\n4\n")
    write(tmp_path / "f.csv" / "part-0", "a\n1\n")
    assert [
        row.a for row in read_in_order(spark, str(tmp_path / "f.csv")).head(9)
    ] == list("1234")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parse_files_preserves_row_order_across_chunks(spark, monkeypatch, line_end):
    monkeypatch.setattr(file_texts, "ROWS_PER_CHUNK", 7)
    rows = [*make_edge_case_rows(100), ("too", "few")]
    files = [
        ("big", to_delimited_text(rows, "\t", line_end)),
        ("empty", ""),
        ("bare", to_delimited_text([])),
    ]
    parsed_df = file_texts.parse_files(
        make_string_df(spark, ["file_path", "file_text"], files), "\t"
    )
    assert sorted(
        parsed_df.select("row_no", "header", "cells", "is_valid").collect()
    ) == [
        (row_no, HEADER, [cell or "" for cell in cells], len(cells) == 3)
        for row_no, cells in enumerate(rows, 1)
    ]


def test_read_sets_huge_method_limit_unless_already_configured(spark, tmp_path):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    path = write(tmp_path / "export.tsv", to_delimited_text([("a", None, "c")]))
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(config_key, "20000")
    for session, limit in ((default_session, "8000"), (configured_session, "20000")):
        assert_rows(read_delimited(session, path, "\t"), [("a", None, "c")])
        assert session.conf.get(config_key) == limit
