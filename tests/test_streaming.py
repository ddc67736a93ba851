"""Tests that streaming results are independent of batch boundaries, restarts and redeliveries."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from formloom.names import BASELINE, FORM, ID_COLUMNS
from formloom.operators.tables import create_local_table
from formloom.plans.forms import Form
from formloom.streaming.feeds import read_change_feed, read_listing_feed
from formloom.streaming.forms import FormRouter
from formloom.streaming.monitors import release_arrival_monitor, site_activity_monitor
from formloom.streaming.sinks import (
    STATE_SETTINGS,
    BatchTable,
    MergedTable,
    get_latest_per_key,
)
from formloom.streaming.vaccines import VaccineTracker
from tests.support import assert_rows, make_export, make_row

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def timestamp_at_hour(hour: float) -> datetime:
    return START + timedelta(hours=hour)


def make_change(
    change_id, record, event=BASELINE, *, hour=0, delay=0, kind="upsert", **values
) -> dict:
    metadata = {
        "change_id": change_id,
        "saved_at": timestamp_at_hour(hour),
        "received_at": timestamp_at_hour(hour + delay),
    }
    return metadata | {"change_kind": kind} | make_row(record, event, **values)


class FileStreamSource:
    """A file source in which each `deliver` call produces one micro-batch of `stream`."""

    def __init__(self, folder, read_feed):
        self._folder = folder / "inbox"
        self._checkpoint = str(folder / "checkpoint")
        self._folder.mkdir()
        self.stream = read_feed(str(self._folder), files_per_batch=1)
        self.out_dir = str(folder / "out")

    def deliver(self, *rows: dict) -> None:
        file_number = len(list(self._folder.iterdir())) + 1
        path = self._folder / f"{file_number}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(self.stream.schema)), path
        )
        os.utime(path, (file_number, file_number))

    def drain(self, job):
        job.start(self._checkpoint).awaitTermination()
        return job.read()

    def crash(self, job, batch_id: int) -> None:
        """Run the job and fail after a table writes `batch_id`, before Spark commits the batch."""
        original_append = BatchTable.append

        def append_then_fail(table, batch_df, current_batch_id):
            original_append(table, batch_df, current_batch_id)
            if current_batch_id == batch_id:
                raise ConnectionError("a made-up failure")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(BatchTable, "append", append_then_fail)
            with pytest.raises(StreamingQueryException, match="a made-up failure"):
                self.drain(job)


@pytest.fixture
def changes(spark, tmp_path) -> FileStreamSource:
    columns = [*ID_COLUMNS, "vacc_vaccyn", "rx_yn"]
    return FileStreamSource(
        tmp_path, partial(read_change_feed, spark, export_columns=columns)
    )


def test_routes_changes_exactly_once_despite_crash_and_redeliveries(changes):
    forms = [
        Form("vaccine", ("vacc_vaccyn",), ("vacc_vaccyn",)),
        Form("treatment", ("rx_yn",), ("rx_yn",), events=(BASELINE,)),
    ]
    router = FormRouter(changes.stream, forms, changes.out_dir)
    assert router.read()["vaccine"].isEmpty()
    multi_form_change = make_change(1, "a", vacc_vaccyn="1", rx_yn="0")
    changes.deliver(
        multi_form_change,
        multi_form_change,
        make_change(2, "a", kind="delete", rx_yn="1"),
    )
    changes.deliver(
        make_change(3, "a", "later", vacc_vaccyn="0", rx_yn="1"), multi_form_change
    )
    changes.crash(router, batch_id=1)
    changes.deliver(
        multi_form_change, make_change(3, "a", "later", vacc_vaccyn="0", rx_yn="1")
    )

    tables = changes.drain(router)
    assert tables["vaccine"].columns == ["change_id", *ID_COLUMNS, "vacc_vaccyn", FORM]
    assert_rows(tables["vaccine"], [(1, "1"), (3, "0")], "change_id", "vacc_vaccyn")
    assert_rows(tables["treatment"], [(1, "0")], "change_id", "rx_yn")


@pytest.mark.parametrize("generation", [1, 100])
def test_vaccine_summary_handles_late_arriving_corrections(
    spark, changes, monkeypatch, generation
):
    table_factory = partial(MergedTable, batches_per_generation=generation)
    monkeypatch.setattr("formloom.streaming.vaccines.MergedTable", table_factory)
    export_rows = [make_row("falls", vacc_vaccyn=code) for code in "19"]
    export_rows += [
        make_row(record, vacc_vaccyn="1")
        for record in ("erased", "untouched", "revived")
    ]
    tracker = VaccineTracker(
        make_export(spark, export_rows), changes.stream, changes.out_dir
    )
    changes.deliver(
        make_change(5, "falls", hour=5, vacc_vaccyn="0"),
        make_change(6, "erased", hour=5, kind="delete"),
        make_change(7, "revived", hour=5, kind="delete"),
    )
    assert_rows(changes.drain(tracker), [("falls", "0", "0"), ("untouched", "1", "1")])

    changes.deliver(
        make_change(4, "falls", hour=5, vacc_vaccyn="9"),
        make_change(8, "erased", hour=4, vacc_vaccyn="1"),
        make_change(9, "revived", "later", hour=6, vacc_vaccyn="10"),
    )
    changes.crash(tracker, batch_id=1)
    expected = [("falls", "0", "0"), ("untouched", "1", "1"), ("revived", None, "10")]
    assert_rows(changes.drain(tracker), expected)


def test_state_is_stored_on_disk_and_session_config_is_preserved(
    spark, changes, tmp_path
):
    original_conf = {name: spark.conf.get(name, "false") for name in STATE_SETTINGS}
    changes.deliver(make_change(1, "a", rx_yn="1"))
    changes.drain(
        FormRouter(changes.stream, [Form("f", ("rx_yn",), ("rx_yn",))], changes.out_dir)
    )
    assert list(tmp_path.glob("checkpoint/state/**/1.changelog"))
    assert original_conf == {
        name: spark.conf.get(name, "false") for name in STATE_SETTINGS
    }


def test_vaccine_batch_reads_only_affected_buckets(spark, changes, tmp_path):
    export_df = make_export(
        spark, [make_row(str(n), vacc_vaccyn="1") for n in range(20)]
    )
    tracker = VaccineTracker(export_df, changes.stream, changes.out_dir)
    changes.drain(tracker)
    log_files = list(tmp_path.glob("out/answers*/**/part-*"))
    unrelated_files = [
        path
        for path in log_files
        if "7" not in pq.ParquetFile(path).read()["record_id"].to_pylist()
    ]
    for path in unrelated_files:
        path.write_text("made-up damage, which any read of this file would trip over")
    changes.deliver(make_change(1, "7", "later", vacc_vaccyn="9"))
    assert unrelated_files
    assert_rows(changes.drain(tracker).where("record_id = '7'"), [("7", "1", "9")])


def test_site_activity_counts_distinct_changes_and_records(changes):
    monitor = site_activity_monitor(changes.stream, changes.out_dir)
    monitor = replace(monitor, table=replace(monitor.table, batches_per_generation=2))
    first_change = make_change(1, "PT10412-1", hour=1, delay=24)
    late_change = make_change(2, "PT10412-1", hour=23.9, delay=24.001, kind="delete")
    changes.deliver(first_change, first_change)
    changes.deliver(make_change(3, "PT10412-1", hour=24), make_change(4, "PT"))
    changes.deliver(first_change, late_change, make_change(5, "PT10412-2"))
    changes.crash(monitor, batch_id=2)
    changes.deliver(late_change)
    assert_rows(
        changes.drain(monitor),
        [
            ("0412", date(2026, 1, 1), 3, 1, 1, 2),
            ("0412", date(2026, 1, 2), 1, 0, 0, 1),
            ("", date(2026, 1, 1), 1, 0, 0, 1),
        ],
    )


def test_release_is_reported_ready_after_all_files_arrive(spark, tmp_path):
    def make_file_entry(
        name: str, hour: int, folder: str = "STUDYAdult_Data_1"
    ) -> dict:
        return {
            "file_path": f"w/{folder}/{name}",
            "size_bytes": 0,
            "modified_at": timestamp_at_hour(hour),
        }

    def get_ready_releases():
        timestamp_columns = ("first_file_at", "ready_at")
        hour_offsets = (
            (F.unix_seconds(name) - START.timestamp()) / 3600
            for name in timestamp_columns
        )
        return source.drain(monitor).select("release_path", *hour_offsets)

    source = FileStreamSource(tmp_path, partial(read_listing_feed, spark))
    monitor = release_arrival_monitor(source.stream, source.out_dir)
    source.deliver(
        make_file_entry("redcap_data.tsv", 5),
        make_file_entry("a/STUDY_eventmap_1.csv", 9),
    )
    source.deliver(make_file_entry("STUDY_DataDictionary_1.csv", 1, "elsewhere"))
    assert_rows(get_ready_releases(), [])
    source.deliver(make_file_entry("STUDY_DataDictionary_1.csv", 7))
    source.crash(monitor, batch_id=2)
    assert_rows(get_ready_releases(), [("w/STUDYAdult_Data_1", 5, 9)])
    source.deliver(
        make_file_entry("STUDY_eventmap_0.csv", 2), make_file_entry("readme.txt", 0)
    )
    assert_rows(get_ready_releases(), [("w/STUDYAdult_Data_1", 2, 7)])


def test_new_generation_compacts_all_previous_batches(spark, tmp_path):
    make_batch = partial(create_local_table, spark, schema="key string, value int")
    upsert = partial(get_latest_per_key, key=["key"])
    table = MergedTable(
        spark, str(tmp_path), make_batch([]).schema, upsert, batches_per_generation=2
    )
    table.append(make_batch([("a", 9), ("b", 9)]), 0)
    table.append(make_batch([("a", 1)]), 1)
    (tmp_path / "1" / "_pending").mkdir(parents=True)
    assert_rows(table.read(), [("a", 1), ("b", 9)])

    table.append(make_batch([("c", 2)]), 2)
    expected = [("a", 1), ("b", 9), ("c", 2)]
    assert_rows(spark.read.parquet(str(tmp_path / "1" / "batch=2")), expected)
    assert all("/1/batch=2/" in path for path in table.read().inputFiles())
