"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names.

A table written there outlives any executor, and its files tell Spark how large it really is.
"""

from __future__ import annotations

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from formloom.sources.storage import Storage, escape_glob_path, unique_child_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MIN_TASK_BYTES = 4 << 20


def scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for output that must remain readable after the job returns."""
    return unique_child_path(scratch_root(spark), purpose)


def scratch_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory that is removed on exit."""
    root = scratch_root(spark)
    return Storage(spark, root).temporary_folder(root, purpose)


def materialize(
    table: DataFrame, path: str, min_task_bytes: int = MIN_TASK_BYTES
) -> DataFrame:
    """Write a table to a new path and read it back to truncate its lineage.

    Spark assigns one task per file until all cores are in use, however small the files are.
    Coalescing to about one task per `min_task_bytes` avoids this and reduces the output file count.
    """
    spark = table.sparkSession
    table.write.parquet(path)
    n_partitions = 1 + Storage(spark, path).total_size(path) // min_task_bytes
    return (
        spark.read.schema(table.schema)
        .parquet(escape_glob_path(path))
        .coalesce(n_partitions)
    )
