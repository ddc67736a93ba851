"""Parse delimited files in bulk, using each file's own header.

The input has one row per file, with its `file_path` and its full contents in `file_text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import evaluate_once, format_key_value_pairs
from formloom.functions.delimited import get_cell_by_name, split_cells, split_records
from formloom.functions.headers import is_api_header, normalize_header
from formloom.functions.values import null_if_empty
from formloom.names import FORM
from formloom.operators.lake import has_role
from formloom.plans.layout import DEFAULT_STUDY, SEPARATORS

ROWS_PER_CHUNK = 1000


def chunk_files(files_df: DataFrame, separator: str) -> DataFrame:
    """Split `file_text` into a `header` and chunks of records, repartitioned across the cluster.

    The task that reads a file only finds record boundaries. The more expensive cell parsing runs
    after the shuffle, so one large file does not become a straggler. Other columns are passed
    through to each chunk.
    """
    passthrough_cols = [name for name in files_df.columns if name != "file_text"]
    offsets = F.sequence(F.lit(1), F.size("records") - 1, F.lit(ROWS_PER_CHUNK))
    chunks = F.transform(
        offsets, lambda offset: F.slice("records", offset + 1, ROWS_PER_CHUNK)
    )
    header = F.col("records")[0].alias("header")
    return (
        files_df.select(
            *passthrough_cols,
            evaluate_once(split_records("file_text", separator)).alias("records"),
        )
        .filter(F.size("records") > 1)
        .select(
            *passthrough_cols, header, F.posexplode(chunks).alias("chunk_no", "chunk")
        )
        .repartition("file_path", "chunk_no")
        .withColumn("header", evaluate_once(split_cells("header", separator)))
    )


def chunk_rows(chunks_df: DataFrame, separator: str) -> DataFrame:
    """Explode the output of `chunk_files` into one row per record.

    Adds a 1-based `row_no`, `cells`, and `is_valid` (whether the cell count matches the header).
    """
    passthrough_cols = [
        name for name in chunks_df.columns if name not in ("chunk_no", "chunk")
    ]
    return (
        chunks_df.select("*", F.posexplode("chunk").alias("place", "record"))
        .select(
            *passthrough_cols,
            (F.col("chunk_no") * ROWS_PER_CHUNK + F.col("place") + 1).alias("row_no"),
            evaluate_once(split_cells("record", separator)).alias("cells"),
        )
        .withColumn("is_valid", F.size("cells") == F.size("header"))
    )


def parse_files(files_df: DataFrame, separator: str) -> DataFrame:
    """Parse files into one row per data record, with `header`, `row_no`, `cells` and `is_valid`."""
    return chunk_rows(chunk_files(files_df, separator), separator)


def export_rows(files_df: DataFrame, study: str = DEFAULT_STUDY) -> DataFrame:
    """Return all export rows, with `cells` as a string, or null if the cell count is wrong."""
    rows_df = parse_files(
        files_df.filter(has_role("export", study)), SEPARATORS["export"]
    )
    sorted_cells = F.col("by_name")
    return rows_df.withColumn(
        "by_name", F.sort_array(F.arrays_zip("header", "cells"))
    ).select(
        "file_path",
        "row_no",
        F.size("cells").alias("n_cells"),
        "is_valid",
        F.when(
            F.col("is_valid"),
            format_key_value_pairs(sorted_cells["header"], sorted_cells["cells"]),
        ).alias("cells"),
    )


def dictionary_cells(files_df: DataFrame, study: str = DEFAULT_STUDY) -> DataFrame:
    """Return the non-empty cells of every data dictionary, with normalized dotted column names."""
    separator = SEPARATORS["dictionary"]
    chunks_df = chunk_files(
        files_df.filter(has_role("dictionary", study)), separator
    ).withColumns(
        {
            "header_style": F.when(is_api_header("header"), "api").otherwise("label"),
            "names": normalize_header("header"),
        }
    )
    return (
        chunk_rows(chunks_df, separator)
        .filter("is_valid")
        .select("*", F.posexplode("cells").alias("place", "cell_text"))
        .filter(F.col("cell_text") != "")
        .select(
            "file_path",
            "row_no",
            (F.col("place") + 1).alias("column_no"),
            "header_style",
            F.get("names", "place").alias("column_name"),
            "cell_text",
        )
    )


def event_map_rows(files_df: DataFrame, study: str = DEFAULT_STUDY) -> DataFrame:
    """Return `file_path`, `unique_event_name` and `form` for each valid row of every event map."""
    rows_df = parse_files(
        files_df.filter(has_role("event_map", study)), SEPARATORS["event_map"]
    )
    names = ("unique_event_name", FORM)
    columns = (
        null_if_empty(get_cell_by_name("header", "cells", name)).alias(name)
        for name in names
    )
    return rows_df.filter("is_valid").select("file_path", *columns)
