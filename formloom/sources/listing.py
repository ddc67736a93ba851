"""List the files in a data lake as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.sources.storage import Storage, escape_glob_path

LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files recursively with `file_path` (relative to `root`), `size_bytes` and `modified_at`.

    Only metadata is read. Spark skips empty files and names that start with `_` or `.`. For
    millions of files, use an object store inventory with the same three columns instead.
    """
    depth = Storage(spark, root).full_name(root).rstrip("/").count("/") + 1
    files_df = spark.read.load(
        escape_glob_path(root), "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(
        F.regexp_replace("path", rf"\A(?:[^/]*/){{{depth}}}", "").alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
