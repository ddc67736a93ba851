"""Queries that parse the raw text of files delivered by sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formloom.jobs.deliveries import split_deliveries
from formloom.operators import file_texts
from formloom.operators.metadata import summarize_event_map
from formloom.queries.study import Study
from formloom.sources.scratch import scratch_path


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered export rows unmodified, flagging those with the wrong field count."""
    return file_texts.export_rows(Study(spark, data_dir).table("file_texts"))


def read_dictionary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered dictionary cells, normalizing both header styles to the same names."""
    return file_texts.dictionary_cells(Study(spark, data_dir).table("file_texts"))


def read_event_map_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each delivered event map schedules each form, flagging one-time forms."""
    event_maps = file_texts.event_map_rows(Study(spark, data_dir).table("file_texts"))
    return summarize_event_map(event_maps, "file_path")


def split_delivered_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each delivered release into forms using its own dictionary, and return the audit."""
    files = Study(spark, data_dir).table("file_texts")
    return split_deliveries(files, scratch_path(spark, "deliveries")).audit
