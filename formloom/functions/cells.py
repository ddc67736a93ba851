"""Expressions over many columns of a wide table.

An export can have thousands of columns, and each Column operation is a call into the JVM. These
helpers therefore build a single SQL string per expression, with names and values escaped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Number of bits in a bigint, excluding the sign bit.
WORD_BITS = 63

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})
_MAX_PUSHED_COLUMNS = 16


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, treating dots and spaces as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.translate(_ESCAPES) + "'"


def as_column(value: ColumnOrName) -> Column:
    """Convert an exact column name to a Column. A Column is returned unchanged."""
    return F.col(quote_identifier(value)) if isinstance(value, str) else value


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an `array<string>` literal."""
    return F.expr(
        f"CAST(array({', '.join(map(quote_literal, values))}) AS array<string>)"
    )


def string_map_literal(entries: Mapping[str, str]) -> Column:
    """Build a `map<string, string>` literal."""
    return F.map_from_arrays(
        string_array_literal(entries), string_array_literal(entries.values())
    )


def columns_to_array(names: Iterable[str]) -> Column:
    """Combine the given columns into a single `array<string>` column."""
    return F.expr(
        f"CAST(array({', '.join(map(quote_identifier, names))}) AS array<string>)"
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive select expression so Catalyst cannot inline it into downstream filters."""
    return F.explode(F.array(value))


def any_non_empty(names: Iterable[str]) -> Column:
    """Return true if any of the columns is neither null nor '', otherwise false or null.

    With few columns, predicate pushdown lets Parquet skip pages that contain no answers. With
    many, a single flat comparison is used instead because it generates far less code.
    """
    columns = [quote_identifier(name) for name in names]
    if 0 < len(columns) <= _MAX_PUSHED_COLUMNS:
        return F.expr(" OR ".join(f"{column} > ''" for column in columns))
    return F.expr(f"greatest({', '.join(columns)}) > ''") if columns else F.lit(False)


def any_checked(names: Iterable[str]) -> Column:
    """Return true if any of the checkbox columns is exactly '1', otherwise false or null."""
    return F.expr(
        " OR ".join(f"{quote_identifier(name)} = '1'" for name in names) or "false"
    )


def row_hash(names: Iterable[str]) -> Column:
    """Compute a position-sensitive 64-bit hash of the given columns."""
    # xxhash64 skips nulls, so add a constant after each column to keep positions distinct.
    hash_args = "".join(f", {quote_identifier(name)}, 0" for name in names)
    return F.expr(f"xxhash64(0{hash_args})")


def any_code_bitmask(
    names: Sequence[str], codes: Iterable[str], *, negate: bool = False
) -> Column:
    """Aggregate rows into a bitmask where bit i is set if column i has any value in `codes`.

    With `negate`, values outside `codes` set the bit instead. The bitmask is packed into an array
    of bigints with `WORD_BITS` bits each. Nulls never set a bit.
    """
    predicate = (
        f"{'NOT IN' if negate else 'IN'} ({', '.join(map(quote_literal, codes))})"
    )
    bits = [
        f"if({quote_identifier(name)} {predicate}, {1 << i % WORD_BITS}L, 0L)"
        for i, name in enumerate(names)
    ]
    words = (
        " | ".join(bits[i : i + WORD_BITS]) for i in range(0, len(bits), WORD_BITS)
    )
    return F.array(*(F.expr(f"bit_or({word})") for word in words))


def get_bit(bitmask_col: str, index_col: str) -> Column:
    """Return the bit of an `any_code_bitmask` result at the index given by `index_col`."""
    word = f"{quote_identifier(bitmask_col)}[int({quote_identifier(index_col)} DIV {WORD_BITS})]"
    return F.expr(f"bit_get({word}, {quote_identifier(index_col)} % {WORD_BITS})")


def format_key_value_pairs(names: ColumnOrName, values: ColumnOrName) -> Column:
    """Serialize parallel arrays as 'a=1|b=2' so that rows of different forms fit in one column.

    Empty values are omitted.
    """
    pairs = F.zip_with(
        names,
        values,
        lambda name, value: F.when(value != "", F.concat(name, F.lit("="), value)),
    )
    return F.concat_ws("|", pairs)
