"""Read directories of incoming Parquet files as streams with an explicit schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from formloom.functions.cells import quote_identifier
from formloom.sources.listing import LISTING_SCHEMA
from formloom.sources.storage import escape_glob_path

CHANGE_HEADER = {
    "change_id": "bigint",
    "saved_at": "timestamp",
    "received_at": "timestamp",
    "change_kind": "string",
}


def read_change_feed(
    spark: SparkSession,
    folder: str,
    export_columns: Iterable[str],
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream row changes with the `CHANGE_HEADER` columns followed by the export columns."""
    types = CHANGE_HEADER | {
        c: "string" for c in export_columns if c not in CHANGE_HEADER
    }
    schema = ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in types.items()
    )
    return _read_feed(spark, folder, schema, files_per_batch)


def read_listing_feed(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream data lake file arrival events: `file_path`, `size_bytes` and `modified_at`."""
    return _read_feed(spark, folder, LISTING_SCHEMA, files_per_batch)


def _read_feed(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(escape_glob_path(folder))
