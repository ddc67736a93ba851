"""Shared input handling for operators that read a document table with `doc_id` and `text`."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.llm.tasks import num_partitions_for

BYTES_PER_ROW = 256


class Corpus(NamedTuple):
    """Documents deduplicated by `doc_id`, with no null ids or texts, and their size statistics."""

    texts: DataFrame
    n_documents: int
    n_bytes: int

    def n_blocks(self, block_bytes: int) -> int:
        """Return the number of blocks of this size needed, including a fixed per-row overhead."""
        return num_partitions_for(
            self.n_bytes + BYTES_PER_ROW * self.n_documents, block_bytes
        )


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with '' and invalid UTF-8 bytes with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def read_corpus(documents: DataFrame) -> Corpus:
    """Deduplicate documents by id and compute size statistics for cross-document operators.

    Null text is treated as empty. Rows with a null id are dropped, since no result could refer to
    them. For duplicate ids, the lexicographically greatest text is kept; texts are shuffled only
    if such duplicates exist. Other columns are ignored.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    stats_by_id = texts.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), F.max(F.octet_length("text")).alias("n_bytes")
    )
    n_ids, n_rows, n_bytes = stats_by_id.agg(
        F.count("*"), F.sum("n_rows"), F.sum("n_bytes")
    ).first()
    if (n_rows or 0) > n_ids:
        texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    return Corpus(texts, n_ids, n_bytes or 0)
