"""Parse delimited text with RFC 4180 quoting into records and cells.

Spark's CSV reader requires one schema for all its input. These expressions need no schema, so a
single job can read files with different headers. Values are preserved exactly: nothing is
trimmed, and backslashes and line breaks within quotes are kept. All regex repetition uses
possessive quantifiers to avoid backtracking and stack overflows on long cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formloom.functions.cells import ColumnOrName, as_column

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_OPEN_QUOTE = '"(?:[^"]++|"")*+'


def _escape_separator(separator: str) -> str:
    return rf"\x{{{ord(separator):x}}}"


def _record_pattern(separator: str) -> str:
    sep = _escape_separator(separator)
    cell_pattern = rf'(?:{_OPEN_QUOTE}")?+[^{sep}\n]*+'
    return rf"(?!\r?\n)({cell_pattern}(?:{sep}{cell_pattern})*+)\n"


def _normalize_file_text(text: ColumnOrName) -> Column:
    return F.concat(
        F.regexp_replace(as_column(text), rf"\A{BYTE_ORDER_MARK}", ""), F.lit("\n")
    )


def split_records(text: ColumnOrName, separator: str) -> Column:
    """Split a file into records, header first, dropping blank lines and any byte-order mark."""
    return F.regexp_extract_all(
        _normalize_file_text(text), F.lit(_record_pattern(separator)), 1
    )


def first_record(text: ColumnOrName, separator: str) -> Column:
    """Return the header record of a file, or '' if the file is empty."""
    return F.regexp_extract(_normalize_file_text(text), _record_pattern(separator), 1)


def strip_carriage_return(record: ColumnOrName) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    record = as_column(record)
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)


def split_cells(record: ColumnOrName, separator: str) -> Column:
    """Split a record into unquoted cells."""
    record = strip_carriage_return(record)
    sep = _escape_separator(separator)
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(separator)),
        F.lit(rf'({_OPEN_QUOTE}"|[^{sep}]*+){sep}'),
        1,
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, separator if separator.isalnum() else "\\" + separator)
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), unquoted).otherwise(cell)


def get_cell_by_name(
    header: ColumnOrName, cells: ColumnOrName, name: Column | str
) -> Column:
    """Return the cell for a column name, or null if the name is not in the header."""
    return F.get(cells, F.array_position(header, name).cast("int") - 1)
