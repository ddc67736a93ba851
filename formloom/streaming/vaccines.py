"""Incrementally maintain each person's vaccination summary as updates and deletes arrive."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formloom.functions.cells import any_non_empty
from formloom.names import RECORD, get_id_columns
from formloom.operators.changes import is_delete
from formloom.operators.joins import join_by_key
from formloom.operators.people import VACCINE_FIELD, summarize_vaccination
from formloom.streaming.sinks import (
    BUCKET,
    MergedTable,
    get_latest_per_key,
    start_foreach_batch,
)

_SEED_BATCH = -1
_CHANGE_ORDER = ("saved_at", "change_id")


class VaccineTracker:
    """Maintains the `summarize_vaccination` result for an export as a change feed is applied.

    A max aggregate does not support retractions, so the underlying answers are kept in a narrow
    changelog. Each batch is appended to the log, and summaries are recomputed for the affected
    records. Deletes remain as tombstones so that a late, older upsert cannot restore a deleted row.

    The log is hash-partitioned by record into `n_buckets`, and each batch reads only the buckets of
    its own records. Set `n_buckets` to several times the typical number of records per batch, and
    do not change it for an existing `out_dir`.
    """

    def __init__(
        self, export: DataFrame, changes: DataFrame, out_dir: str, n_buckets: int = 32
    ):
        spark = export.sparkSession
        key = get_id_columns(changes.columns)
        answer = F.when(~is_delete(), F.col(VACCINE_FIELD)).alias(VACCINE_FIELD)
        self._exported = export.filter(any_non_empty([VACCINE_FIELD])).select(
            *key, VACCINE_FIELD
        )
        self._changes = changes.select(*key, *_CHANGE_ORDER, answer)
        self._answers = MergedTable(
            spark,
            f"{out_dir}/answers-in-{n_buckets}",
            self._changes.schema,
            partial(get_latest_per_key, key=key, order=_CHANGE_ORDER),
            bucket=F.pmod(F.xxhash64(RECORD), F.lit(n_buckets)),
        )
        self._summary = MergedTable(
            spark,
            f"{out_dir}/summary",
            summarize_vaccination(export).schema,
            partial(get_latest_per_key, key=[RECORD]),
        )

    def start(
        self, checkpoint_dir: str, trigger: Mapping | None = None
    ) -> StreamingQuery:
        if not self._summary.has_batches():
            self._seed()
        elif not self._answers.has_batches():
            raise ValueError(
                "the log of this folder was begun with another number of buckets"
            )
        return start_foreach_batch(self._changes, self._apply, checkpoint_dir, trigger)

    def read(self) -> DataFrame:
        """Return the current summary, excluding null tombstones of records with no answers left."""
        return self._summary.read().filter(F.col("vacc_vaccyn_max").isNotNull())

    def _seed(self) -> None:
        """Seed the log and summary from the export. Null timestamps sort before every change."""
        self._answers.append(self._exported.to(self._answers.schema), _SEED_BATCH)
        self._summary.append(summarize_vaccination(self._exported), _SEED_BATCH)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._answers.append(batch_df, batch_id)
        record_ids_df = batch_df.select(RECORD).distinct()
        buckets = batch_df.select(F.collect_set(self._answers.bucket)).first()[0]
        bucket_filter = F.col(BUCKET).isin(buckets)
        answers_df = self._answers.read(
            lambda df: join_by_key(
                df.filter(bucket_filter), record_ids_df, [RECORD], "left_semi"
            )
        )
        self._summary.append(summarize_vaccination(answers_df), batch_id)
