"""Tests for WARC write/read round trips and capture assembly from synthetic records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
import pytest

from formloom.llm import queries, warc
from formloom.llm.warc_format import parse_records
from tests.llm import support
from tests.llm.support import collect_by_id

# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n\0"
)
PAGES = [
    (1, "http://example.com/a?b#c", "<p>é</p>"),
    (9, "http://example.com/é b\r\nWARC-Type: x", "<p>é</p>"),
    (-4, None, "<p>é</p>"),
    (2, "", None),
    (3, "no scheme", ""),
    (5, "http://example.com/a?b#c", FAKE_WARC_HEADER),
    (6, "http://[broken/", "long " * 2_000_000),
]


def make_pages_df(spark, rows: list[tuple]):
    column_types = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(column_types.items())
    }
    return support.with_clashing_columns(spark, columns)


def make_warc_record(
    record_type: str, record_id: str | None, *concurrent_to: str
) -> bytes:
    lines = ["WARC/1.0", f"warc-type: {record_type}", "Content-Length: 2"]
    lines += [f"WARC-Record-ID:\r\n {record_id}"] if record_id else []
    lines += [f"WARC-Concurrent-To: {linked_id}" for linked_id in concurrent_to]
    return "\r\n".join([*lines, "", "ok", "", ""]).encode()


def test_archived_pages_round_trips_edge_case_pages(spark, tmp_path):
    make_pages_df(spark, [*PAGES, PAGES[0], (None, "u", "no id")]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    revisits = {1: 9, -4: 9, 2: 3}
    report = queries.archived_pages(spark, str(tmp_path))
    assert collect_by_id(
        report, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    ) == {
        page_id: (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "revisit" if page_id in revisits else "response",
            revisits.get(page_id),
        )
        for page_id, payload in payloads.items()
    }


def test_archives_use_one_gzip_member_per_record_and_preserve_payloads(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        make_pages_df(spark, PAGES),
        str(archive_dir),
        min_revisit_bytes=100,
        pages_per_file=2,
    )
    members = []
    for file in archive_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == 3 * len(PAGES)
    assert all(
        x.startswith(b"WARC/1.1\r\n") and x.endswith(b"\r\n\r\n") for x in members
    )

    captures = warc.assemble_captures(
        warc.read_records(spark, str(archive_dir))
    ).collect()
    assert {x.metadata[0].fields: x.response.payload for x in captures} == {
        f"page-id: {page_id}\r\n": (html or "").encode() for page_id, _, html in PAGES
    }
    for capture in captures:
        assert [x.target_uri for x in capture.requests] == [capture.response.target_uri]
        assert (
            capture.response.stated_digest == f"sha1:{capture.response.payload_digest}"
        )


def test_assemble_captures_joins_records_linked_in_either_direction(spark, tmp_path):
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "r1"),
        make_warc_record("request", "q2"),
        make_warc_record("metadata", "m2", "q2"),
        make_warc_record("request", "q3", "lost"),
        make_warc_record("response", None),
        *(make_warc_record("metadata", f"many{n}", "r4") for n in range(30)),
    ]
    gzip_records = [
        make_warc_record("request", "q1", "r1"),
        make_warc_record("request", "q1", "r1"),
        make_warc_record("metadata", "m1", "r2", "r1"),
        make_warc_record("response", "r2", "q2"),
        make_warc_record("metadata", "m3", "q3"),
        make_warc_record("resource", "r4", "r1"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    rows = warc.assemble_captures(warc.read_records(spark, str(tmp_path)), 8).collect()
    actual = {
        row.capture_id.rpartition("/")[2]: (
            row.response is not None,
            [x.record_id for x in row.requests + row.metadata],
        )
        for row in rows
        if row.capture_id != "r4"
    }
    assert actual == {
        "r1": (True, ["q1", "m1"]),
        "r2": (True, ["q2", "m2"]),
        "lost": (False, ["q3", "m3"]),
        "a.warc#5": (True, []),
    }
    capture_parts = [row for row in rows if row.capture_id == "r4"]
    assert (
        len(capture_parts) == 4
        and sum(len(row.metadata) for row in capture_parts) == 30
    )
    assert [row.part for row in capture_parts if row.response] == [0]


def test_assemble_captures_follows_transitive_links(spark, tmp_path):
    linked_records = [
        make_warc_record("response", "r1", "m0"),
        *(make_warc_record("metadata", f"m{n}", f"m{n + 1}") for n in range(6)),
        make_warc_record("metadata", "m6", "r2"),
        make_warc_record("response", "r2"),
        *(make_warc_record("metadata", f"s{n}", f"s{n + 1}") for n in range(6)),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(linked_records))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    assert collect_by_id(
        captures, "capture_id", "response.record_id", "metadata.record_id"
    ) == {
        "r1": ("r1", ["m0", "m1", "m2", "m3"]),
        "r2": ("r2", ["m4", "m5", "m6"]),
        "s0": (None, [f"s{n}" for n in range(6)]),
    }


@pytest.mark.parametrize(
    "damaged",
    [
        b"<html>",
        make_warc_record("response", "r")[:-6],
        gzip.compress(make_warc_record("response", "r"))[:-9],
    ],
)
def test_parse_records_rejects_corrupt_input(damaged):
    with pytest.raises(ValueError):
        list(parse_records(damaged))


def test_archived_pages_returns_no_rows_for_empty_input(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
