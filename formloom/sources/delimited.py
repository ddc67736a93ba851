"""Read delimited text files into DataFrames of string columns, preserving values exactly.

Files have a header, RFC 4180 quoting, and any mix of LF and CRLF line endings. A quote inside an
unquoted cell is a literal character. A directory of part files is read as one file. Empty cells
become null. The same reader is used regardless of file size; see `records`.
"""

from __future__ import annotations

import csv
import logging
from collections import Counter
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.functions.cells import quote_identifier, string_array_literal
from formloom.functions.delimited import BYTE_ORDER_MARK, split_cells
from formloom.session import set_codegen_method_limit
from formloom.sources.records import read_records
from formloom.sources.storage import Storage

logger = logging.getLogger(__name__)

_ORDER_COLUMNS = ("file", "split", "place")


def read_delimited(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read a delimited file of any size. Row order is not guaranteed.

    A row with the wrong number of cells fails the read, because its values may be misaligned.
    """
    header = _read_header(spark, path, separator)
    return _as_columns(
        _read_data_rows(spark, path, separator, header, len(header)), header
    )


def read_in_order(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read a data dictionary or lookup file, preserving row order.

    Spreadsheets omit trailing empty cells, so short rows are padded with nulls. A truncated file
    looks the same, so the number of short rows is logged as a warning.
    """
    header = _read_header(spark, path, separator)
    df = _read_data_rows(spark, path, separator, header, min_cells=1)
    if n_short_rows := df.filter(F.size("cells") < len(header)).count():
        logger.warning("padding %d short row(s) of %s with nulls", n_short_rows, path)
    return _as_columns(df.coalesce(1).sortWithinPartitions(*_ORDER_COLUMNS), header)


def read_zip_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read `zip` and `state` from a CSV lookup, adding a monotonically increasing `line_no`."""
    line_no = F.monotonically_increasing_id().alias("line_no")
    return read_in_order(spark, path).select(line_no, "zip", "state")


def write_delimited(
    df: DataFrame, path: str, separator: str = ",", *, rows_per_part: int = 1_000_000
) -> None:
    """Write a new directory of part files that `read_delimited` reads losslessly, in parallel."""
    df.write.option("maxRecordsPerFile", rows_per_part).csv(
        path,
        sep=separator,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _read_header(spark: SparkSession, path: str, separator: str) -> list[str]:
    """Read and validate the column names from the first part file."""
    storage = Storage(spark, path)
    part_files = storage.data_files(path)
    if not part_files:
        raise ValueError(f"{path} is empty")
    with closing(storage.lines(part_files[0].path)) as lines:
        lines_without_bom = (line.removeprefix(BYTE_ORDER_MARK) for line in lines)
        header = next(
            filter(None, csv.reader(lines_without_bom, delimiter=separator)), None
        )
    if not header:
        raise ValueError(f"{path} has no header")
    if duplicates := [
        name for name, n in Counter(map(str.lower, header)).items() if n > 1
    ]:
        raise ValueError(f"{path} repeats the header names {duplicates}")
    return header


def _read_data_rows(
    spark: SparkSession, path: str, separator: str, header: list[str], min_cells: int
) -> DataFrame:
    """Return the `cells` of each non-header record, validating headers and cell counts on read."""
    cells = F.col("cells")
    is_header = F.expr("split = 0 AND place = 0")
    header_error = F.format_string("%s has another header than the first part", "file")
    row_error = F.format_string(
        f"MALFORMED row in %s: it has %d cells, and the header {len(header)}",
        "file",
        F.size(cells),
    )
    validated_cells = (
        F.when(
            is_header & (cells != string_array_literal(header)),
            F.raise_error(header_error),
        )
        .when(~F.size(cells).between(min_cells, len(header)), F.raise_error(row_error))
        .when(~is_header, F.array(cells))
    )
    # Use explode, not a filter: predicate pushdown would re-split each record for every condition.
    return (
        read_records(spark, path, separator)
        .select(*_ORDER_COLUMNS, split_cells("record", separator).alias("cells"))
        .select(*_ORDER_COLUMNS, F.explode(validated_cells).alias("cells"))
    )


def _as_columns(df: DataFrame, header: list[str]) -> DataFrame:
    set_codegen_method_limit(df.sparkSession)
    cell_expr = "if(get(cells, {0}) <> '', get(cells, {0}), NULL) AS {1}".format
    return df.selectExpr(
        *(cell_expr(i, quote_identifier(name)) for i, name in enumerate(header))
    )
