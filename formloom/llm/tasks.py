"""Run Arrow functions in Spark tasks on size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from formloom.llm.arrays import binary_array, flatten_bytes, slice_by_weight
from formloom.llm.memory import call_and_release_memory, release_freed_memory
from formloom.shipping import ship_library
from formloom.sources.scratch import scratch_path
from formloom.sources.storage import escape_glob_path

BATCH_SLICE_BYTES = 4 << 20
# Spark tracks a shuffle block per map/reduce task pair, so neither count can be in the millions.
MAX_TASKS = 1 << 16
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000
_COUNTERS_PER_PAGE = 1 << 12


def materialize(
    table: DataFrame, name: str, folder: str | None = None, options: dict | None = None
) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, to survive executor loss."""
    spark = table.sparkSession
    path = f"{folder}/{name}" if folder else scratch_path(spark, name)
    table.write.options(**(options or {})).parquet(path)
    return spark.read.schema(table.schema).parquet(escape_glob_path(path))


def num_partitions_for(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold `total_size`, with a minimum of one."""
    return max(1, -(-(total_size or 0) // partition_size))


def hash_partition_id(n_partitions: int | Column, *columns: str | Column) -> Column:
    """Hash the columns to a partition id below `n_partitions`, stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_partitions))


def group_by_partition(table: DataFrame, column: str, n_partitions: int) -> GroupedData:
    """Group by partition id using `n_partitions` tasks, ignoring the session's shuffle setting.

    The task count is capped at `MAX_TASKS`. Above that, each task processes several groups
    sequentially, so its memory use does not grow.
    """
    ship_library(table.sparkSession)
    return table.repartition(min(n_partitions, MAX_TASKS), column).groupBy(column)


def map_batches(
    table: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Map each Arrow batch to zero or more output batches."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (result for batch in batches for result in func(batch))
        release_freed_memory()

    ship_library(table.sparkSession)
    return table.mapInArrow(apply, schema)


def slice_by_size(cells: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Split a string, binary or list column into slices small enough to process at once."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(cells.type) else pc.binary_length
    )
    return slice_by_weight(
        length_func(cells).fill_null(0).to_numpy(), BATCH_SLICE_BYTES
    )


def apply_array_udf(
    spark: SparkSession,
    cells: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply an array function to a column as an Arrow UDF, in size-bounded slices.

    The UDF is marked nondeterministic so that it is evaluated only once; otherwise the optimizer
    may duplicate it into every filter and field that uses it. Each batch and its result are held
    fully in memory in both the JVM and Python, so this also sets the session's Arrow batch size
    limit if it is not already configured.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def apply(batch: pa.Array) -> pa.Array:
        return call_and_release_memory(
            pa.concat_arrays, (func(batch[rows]) for rows in slice_by_size(batch))
        )

    return F.arrow_udf(apply, return_type).asNondeterministic()(cells)


def aggregate_counts(
    table: DataFrame,
    update_counts: Callable[[np.ndarray, pa.RecordBatch], None],
    n_counters: int,
) -> np.ndarray:
    """Aggregate a DataFrame into `n_counters` integers; `update_counts` adds one batch in place.

    Each task computes partial counts. These are summed page by page across the cluster, so the
    driver collects only one copy.
    """
    n_pages = num_partitions_for(n_counters, _COUNTERS_PER_PAGE)
    schema = "page long, cells binary"

    def encode_pages(counts: np.ndarray) -> pa.RecordBatch:
        nonzero_pages = np.flatnonzero(counts.any(axis=1))
        encoded = binary_array(
            counts[nonzero_pages].ravel(),
            np.full(len(nonzero_pages), _COUNTERS_PER_PAGE),
        )
        return pa.record_batch({"page": nonzero_pages, "cells": encoded})

    def count_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((n_pages, _COUNTERS_PER_PAGE), np.int64)
        for batch in batches:
            update_counts(counts.ravel()[:n_counters], batch)
        return counts

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((n_pages, _COUNTERS_PER_PAGE), np.int64)
        for batch in batches:
            pages = (
                flatten_bytes(batch["cells"])[0]
                .view(np.int64)
                .reshape(-1, _COUNTERS_PER_PAGE)
            )
            for page_id, page_counts in zip(batch["page"].to_numpy(), pages):
                counts[page_id] += page_counts
        return counts

    ship_library(table.sparkSession)
    merged_df = (
        table.mapInArrow(
            lambda batches: iter(
                [encode_pages(call_and_release_memory(count_partition, batches))]
            ),
            schema,
        )
        .repartition("page")
        .mapInArrow(lambda batches: iter([encode_pages(merge_counts(batches))]), schema)
    )
    return merge_counts(merged_df.toArrow().to_batches()).ravel()[:n_counters]
