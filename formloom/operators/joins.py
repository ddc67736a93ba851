"""Skew-tolerant joins, for data in which one key has a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import quote_identifier
from formloom.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_CELL = 16
_SIEVE_WORDS = 1 << 19
_KEYS_PER_WORD = 4


def join_by_key(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup with at most one row per key. Null keys match.

    Spark broadcasts the lookup if it measures it as small. Otherwise adaptive query execution
    splits each skewed partition of `df`, but only when both sides come directly from a shuffle.
    Null-safe keys guarantee that: with plain equality, a lookup that was just aggregated by the
    join key would keep its partitioning, and the hot key would stay in one task.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    condition = " AND ".join(
        f"{quote_identifier(a)} <=> {quote_identifier(b)}"
        for a, b in key_aliases.items()
    )
    joined = df.join(lookup.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def key_hash(key: Sequence[str]) -> Column:
    """Hash the key columns into the 64-bit `_hash` column used by `BloomFilter`."""
    return F.xxhash64(
        *(F.col(quote_identifier(name)).cast("string") for name in key)
    ).alias("_hash")


class BloomFilter:
    """A fixed-size Bloom filter over a table of `key_hash` values, materialized once at `path`."""

    def __init__(self, hashes: DataFrame, key: Sequence[str], path: str):
        self._key = key
        self._word = F.expr(f"pmod(_hash >> 18, {_SIEVE_WORDS})")
        self._bits = F.expr(
            " | ".join(f"(1L << int((_hash >> {n}) & 63))" for n in (0, 6, 12))
        )
        words = hashes.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._bits).alias("_bits")
        )
        self._words = F.broadcast(materialize(words, path))

    @staticmethod
    def capacity() -> int:
        """Return the maximum number of keys for a false positive rate of about 1% or less."""
        return _KEYS_PER_WORD * _SIEVE_WORDS

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches, without a shuffle."""
        hashed = df.select("*", key_hash(self._key))
        joined = hashed.join(self._words, self._word == F.col("_word"), "left")
        might_match = F.zeroifnull("_bits").bitwiseAND(self._bits) == self._bits
        temp_columns = ("_hash", "_word", "_bits")
        return joined.filter(might_match).drop(*temp_columns), joined.filter(
            ~might_match
        ).drop(*temp_columns)


def split_by_key(
    df: DataFrame, keys: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Split a wide DataFrame into rows that may match `keys` and rows that definitely don't.

    The key set grows with the data, so a fixed-size `BloomFilter` is broadcast instead. Only its
    candidate rows are joined to the keys' 64-bit hashes, once, and materialized under `path` with
    a match flag. The two results can then be read repeatedly without another shuffle.
    """
    return split_by_hash(df, keys.columns, keys.select(key_hash(keys.columns)), path)


def split_by_hash(
    df: DataFrame, key: Sequence[str], hashes: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Like `split_by_key`, for keys given as `key_hash` values."""
    hashes = materialize(hashes.distinct(), f"{path}/hashes")
    candidates, unmatched = BloomFilter(hashes, key, f"{path}/sieve").divide(df)
    candidates = candidates.select("*", key_hash(key)).join(
        hashes.withColumn("_picked", F.lit(True)), "_hash", "left"
    )
    candidates = materialize(candidates.drop("_hash"), f"{path}/caught")
    false_positives = candidates.filter("_picked IS NULL").drop("_picked")
    return candidates.filter("_picked").drop("_picked"), unmatched.union(
        false_positives
    )


def join_strategy(lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> str:
    """Measure a lookup and return its join hint: 'broadcast' if within `max_bytes`, else 'merge'.

    Spark's size estimate, from compressed files, can be far too low for the keys of a sparse table.
    """
    concat_sql = f"concat_ws('', {', '.join(map(quote_identifier, lookup.columns))})"
    row_bytes_sql = (
        f"octet_length({concat_sql}) + {_BYTES_PER_CELL * len(lookup.columns)}"
    )
    n_bytes = lookup.selectExpr(f"sum({row_bytes_sql})").first()[0] or 0
    return "broadcast" if n_bytes <= max_bytes else "merge"
