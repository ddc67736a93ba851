"""Streaming aggregations for daily site activity and release arrivals.

Neither sets a watermark, because late data must always be counted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formloom.functions.dates import utc_date
from formloom.functions.recodes import site_code
from formloom.names import RECORD
from formloom.operators.changes import is_delete
from formloom.operators.lake import delivery_path, has_role, release_cohort
from formloom.plans.layout import DEFAULT_STUDY, ROLES
from formloom.streaming.sinks import (
    BATCH,
    MergedTable,
    deduplicate_stream,
    get_latest_per_key,
    start_foreach_batch,
)

_ACTIVITY_COUNTS = ("n_changes", "n_deletes", "n_late", "n_records")


@dataclass(frozen=True)
class Monitor:
    """Merges each micro-batch of `updates` into the stored `table`."""

    updates: DataFrame
    table: MergedTable

    def start(
        self, checkpoint_dir: str, trigger: Mapping | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            self.updates, self._store, checkpoint_dir, trigger, "update"
        )

    def read(self) -> DataFrame:
        """Return the current aggregation result."""
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            self.table.merge(batch_df.withColumn(BATCH, F.lit(batch_id))), batch_id
        )


def site_activity_monitor(
    changes: DataFrame, out_dir: str, late_after_hours: int = 24
) -> Monitor:
    """Track `n_changes`, `n_deletes`, `n_late` and distinct `n_records` per site and UTC save date.

    Streaming does not support distinct counts, so each change is exploded into two events: one for
    the change itself and one for the record's activity that day. Events are deduplicated and then
    counted. State is keyed by change and by record, so a high-volume site does not cause skew.
    """
    is_change = F.col("is_change")
    delay_micros = F.unix_micros("received_at") - F.unix_micros("saved_at")
    count_conditions = {
        "n_changes": is_change,
        "n_deletes": is_change & is_delete(),
        "n_late": is_change & (delay_micros > late_after_hours * 3_600_000_000),
        "n_records": ~is_change,
    }
    events_df = changes.withColumn("is_change", F.explode(F.lit([True, False]))).select(
        F.when(is_change, F.col("change_id")).alias("change_id"),
        RECORD,
        utc_date("saved_at").alias("saved_date"),
        *(
            count_conditions[name].cast("bigint").alias(name)
            for name in _ACTIVITY_COUNTS
        ),
    )
    updates_df = deduplicate_stream(events_df, events_df.columns)
    updates_df = updates_df.select(
        site_code().alias("site"), "saved_date", *_ACTIVITY_COUNTS
    )
    return Monitor(
        updates_df,
        MergedTable(changes.sparkSession, out_dir, updates_df.schema, _daily_totals),
    )


def _daily_totals(counts: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in _ACTIVITY_COUNTS)
    return counts.groupBy("site", "saved_date").agg(*totals)


def release_arrival_monitor(
    files: DataFrame, out_dir: str, study: str = DEFAULT_STUDY
) -> Monitor:
    """Track releases whose three files have all arrived, with `first_file_at` and `ready_at`.

    A release is emitted in the micro-batch that completes it. A late event for an older file
    corrects the release's timestamps.
    """
    release = F.col("release_path")
    timestamps = (
        F.when(has_role(role, study), F.col("modified_at")).alias(role)
        for role in ROLES
    )
    arrivals_df = (
        files.select(delivery_path().alias("release_path"), *timestamps)
        .filter(release_cohort(release, study).isNotNull())
        .groupBy(release)
        .agg(*(F.min(role).alias(role) for role in ROLES))
    )
    ready_df = arrivals_df.dropna(subset=list(ROLES)).select(
        release,
        F.least(*ROLES).alias("first_file_at"),
        F.greatest(*ROLES).alias("ready_at"),
    )
    upsert = partial(get_latest_per_key, key=["release_path"])
    return Monitor(
        ready_df, MergedTable(files.sparkSession, out_dir, ready_df.schema, upsert)
    )
