"""Parquet sinks with exactly-once micro-batch writes.

A table is a directory with one `batch=N` partition per micro-batch. Each partition is committed by
a single rename, so, like a streaming checkpoint, it requires a file system with atomic renames.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from formloom.functions.cells import quote_identifier
from formloom.sources.storage import Storage, escape_glob_path

BATCH = "batch"
BUCKET = "bucket"
AVAILABLE_NOW_TRIGGER = {"availableNow": True}
# State grows with the feed, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class BatchTable:
    """An append-only table at `path`, partitioned by micro-batch.

    If a `bucket` expression is given, each batch is also partitioned by its value, which enables
    partition pruning for filters on the `bucket` column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    bucket: Column | None = None

    def has_batches(self) -> bool:
        entries = Storage(self.spark, self.path).entries(self.path)
        return any(entry.name.startswith(f"{BATCH}=") for entry in entries)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping the commit if it succeeded before a restart.

        The rows are always computed, because that is what commits the stream's state.
        """
        storage = Storage(self.spark, self.path)
        partition_path = f"{self.path}/{BATCH}={batch_id}"
        writer = rows.write
        if self.bucket is not None:
            bucketed_df = rows.withColumn(BUCKET, self.bucket).hint("rebalance", BUCKET)
            writer = bucketed_df.write.partitionBy(BUCKET)
        with storage.temporary_folder(self.path, "_pending") as staging_dir:
            writer.parquet(f"{staging_dir}/rows")
            if not storage.exists(partition_path):
                storage.move(f"{staging_dir}/rows", partition_path)

    def read(self) -> DataFrame:
        """Return all committed rows, including the `batch` and optional `bucket` columns."""
        partition_cols = [BATCH] if self.bucket is None else [BATCH, BUCKET]
        schema = StructType(
            [*self.schema, *(StructField(c, LongType()) for c in partition_cols)]
        )
        if not Storage(self.spark, self.path).exists(self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(escape_glob_path(self.path))


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table. `merge` reduces the stored batches to the current rows.

    Batches are stored in numbered generations. The first batch of each generation compacts the
    previous one, so a read scans at most `batches_per_generation` batches, however long the stream
    has run. Older generations are no longer read and may be deleted.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    batches_per_generation: int = 100
    bucket: Column | None = None

    def has_batches(self) -> bool:
        return self._current().has_batches()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch exactly once. Negative IDs are for seed rows that precede the stream."""
        current = self._current()
        target = self._generation(max(batch_id, 0) // self.batches_per_generation)
        if target.path != current.path:
            batch_df = rows.withColumn(BATCH, F.lit(batch_id))
            rows = self.merge(current.read().drop(BUCKET).unionByName(batch_df))
        target.append(rows, batch_id)

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows. `prefilter` may drop whole keys so fewer rows are merged."""
        rows = self._current().read()
        return self.merge((prefilter(rows) if prefilter else rows).drop(BUCKET))

    def _generation(self, generation_id: int) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.path}/{generation_id}", self.schema, self.bucket
        )

    def _current(self) -> BatchTable:
        entries = Storage(self.spark, self.path).entries(self.path)
        generation_ids = sorted(
            (int(e.name) for e in entries if e.name.isdigit()), reverse=True
        )
        nonempty_generations = filter(
            BatchTable.has_batches, map(self._generation, generation_ids)
        )
        return next(nonempty_generations, self._generation(0))


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = (BATCH,)
) -> DataFrame:
    """Merge upserts by keeping the last row per key, sorted by `order` with nulls first."""
    value_cols = [name for name in rows.columns if name not in (*key, *order, BATCH)]
    latest_df = rows.groupBy(*key).agg(
        F.max(F.struct(*order, *value_cols)).alias("row")
    )
    return latest_df.select(*key, "row.*").drop(BATCH)


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. Requires update mode.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas partial aggregation
    combines duplicates before the shuffle. A key is new if its first and last batch timestamps are
    equal.
    """
    value_struct = F.struct(
        *(quote_identifier(name) for name in stream.columns if name not in key)
    )
    value_aggs = (
        [F.first(value_struct).alias("_rest")] if len(stream.columns) > len(key) else []
    )
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    agg_df = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*key)
        .agg(is_new, *value_aggs)
    )
    return agg_df.filter("_is_new").select(*key, *["_rest.*"] * len(value_aggs))


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger: Mapping[str, object] | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    Without a `trigger`, the query stops after processing all available data. The query captures
    `STATE_SETTINGS` at startup, after which the session's own settings are restored.
    """
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or AVAILABLE_NOW_TRIGGER))
    )
    conf = stream.sparkSession.conf
    with _QUERY_START_LOCK, ExitStack() as cleanup:
        for name, value in STATE_SETTINGS.items():
            cleanup.callback(conf.set, name, conf.get(name, "false"))
            conf.set(name, value)
        return writer.start()
