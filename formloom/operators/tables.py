"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formloom.functions.cells import (
    columns_to_array,
    quote_identifier,
    string_array_literal,
)
from formloom.names import ID_COLUMNS

T = TypeVar("T")

# Whole-stage codegen applies only up to 100 columns, and the JVM JIT-compiles the generated loop
# only if it is short. Beyond these limits a scan is about ten times slower.
MAX_COLUMNS_PER_SCAN = 48


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a local relation from metadata rows, so that Spark knows its size when planning."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_table(spark: SparkSession, columns: Iterable[str]) -> DataFrame:
    """Create an empty DataFrame with the given string columns."""
    return select_columns(spark.range(0).drop("id"), columns)


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns, adding any missing ones as null string columns."""
    existing = set(df.columns)
    return df.selectExpr(
        *(
            (
                quote_identifier(c)
                if c in existing
                else f"CAST(NULL AS string) AS {quote_identifier(c)}"
            )
            for c in columns
        )
    )


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace '' with null in non-ID columns, so missing answers have a single representation."""
    # On wide tables, query planning is much faster with `if` than with `nullif`.
    nullif_sql = "if({0} = '', NULL, {0}) AS {0}".format
    return df.selectExpr(
        *(c if c in ID_COLUMNS else nullif_sql(quote_identifier(c)) for c in df.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns in the same order.

    Spark re-analyzes both sides of every union, so the unions are built as a balanced tree.
    """
    first, *rest = dfs
    if not rest:
        return first
    mid = len(rest) // 2
    return union_all([first, *rest[:mid]]).union(union_all(rest[mid:]))


def pack_scan_groups(
    items: Iterable[T], get_width: Callable[[T], int] = lambda _: 1
) -> list[list[T]]:
    """Pack items into one or more groups that are each narrow enough for a fast scan.

    `get_width` returns the number of column references in an item.
    """
    groups = [[]]
    remaining_width = MAX_COLUMNS_PER_SCAN
    for item in items:
        if get_width(item) > remaining_width and groups[-1]:
            groups.append([])
            remaining_width = MAX_COLUMNS_PER_SCAN
        groups[-1].append(item)
        remaining_width -= get_width(item)
    return groups


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    name_as: str = "field_name",
    value_as: str = "answer",
    *,
    keep_blanks: bool = False,
) -> DataFrame:
    """Unpivot `value_columns` to one row per non-empty cell, retaining `id_columns`.

    Each column group is scanned separately. With Parquet, each value is still read only once.
    """
    cells = union_all(
        _unnest(df, id_columns, names, columns_to_array(names))
        for names in pack_scan_groups(value_columns)
    )
    predicate = "_value IS NOT NULL" if keep_blanks else "_value <> ''"
    return cells.where(predicate).toDF(*id_columns, name_as, value_as)


class DerivedColumn(NamedTuple):
    """A named string expression with approximately `width` column references."""

    name: str
    text: Column
    width: int


def melt_derived(
    df: DataFrame,
    id_columns: Sequence[str],
    derived_columns: Iterable[DerivedColumn],
    name_as: str = "field_name",
    value_as: str = "answer",
) -> DataFrame:
    """Unpivot like `melt`, using derived string expressions instead of existing columns."""
    cells = union_all(
        _unnest(
            df, id_columns, [d.name for d in group], F.array(*(d.text for d in group))
        )
        for group in pack_scan_groups(derived_columns, lambda derived: derived.width)
    )
    return cells.where("_value <> ''").toDF(*id_columns, name_as, value_as)


def _unnest(
    df: DataFrame, id_columns: Sequence[str], names: list[str], values: Column
) -> DataFrame:
    cells = F.posexplode(values.cast("array<string>")).alias("_place", "_value")
    return df.select(*id_columns, cells).select(
        *id_columns, F.get(string_array_literal(names), "_place"), "_value"
    )
