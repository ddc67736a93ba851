"""Yes/no features as bits, and how often each pattern of them occurs.

Twelve symptoms have at most 4,096 patterns, whether there are a thousand visits or a trillion.
Their counts are all that a model of them needs, so its iterations never return to the data.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import WORD_BITS, quote_identifier
from formloom.shipping import ship_library
from formloom.sources.scratch import materialize, scratch_path

MAX_HELD_CELLS = 1 << 21


class PatternBlock(NamedTuple):
    """Some patterns: a row of zeros and ones for each, its count, and a hash of it."""

    features: np.ndarray
    weights: np.ndarray
    hashes: np.ndarray


class PatternCounts:
    """The counts of the patterns in a column of bits (see `any_code_bits`).

    A model sees them only through `fold`, so it runs the same steps for any number of features. If
    the counts are measured to be few they are held here as one block, which saves a job per step.
    """

    def __init__(self, table: DataFrame, bits: str | Column, places: Sequence[int]):
        counts = table.groupBy(F.col(bits) if isinstance(bits, str) else bits).count()
        counts = counts.toDF("pattern", "count").withColumn(
            "hash", F.xxhash64("pattern")
        )
        self._unpack = partial(_unpack, np.array(places))
        self._stored = None
        max_rows = MAX_HELD_CELLS // len(places)
        self._held = (
            counts.limit(max_rows + 1).toArrow().sort_by("hash").combine_chunks()
        )
        if len(self._held) > max_rows:
            ship_library(table.sparkSession)
            self._stored = materialize(
                counts, scratch_path(table.sparkSession, "patterns")
            )

    def __bool__(self) -> bool:
        return len(self._held) > 0

    def fold(
        self, summarize: Callable[[PatternBlock], np.ndarray], merge: Callable = np.add
    ) -> np.ndarray:
        """The merged summaries of all blocks. There must be a pattern."""
        unpack = self._unpack
        if self._stored is None:
            return summarize(unpack(*self._held.to_batches()))

        def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if summaries := [summarize(unpack(batch)) for batch in batches]:
                yield pa.record_batch(
                    {"summary": [pickle.dumps(reduce(merge, summaries))]}
                )

        rows = self._stored.mapInArrow(per_task, "summary binary").collect()
        return reduce(merge, (pickle.loads(row.summary) for row in rows))


def _unpack(places: np.ndarray, counts: pa.RecordBatch) -> PatternBlock:
    words = counts["pattern"].flatten().to_numpy().reshape(len(counts), -1)
    features = words[:, places // WORD_BITS] >> places % WORD_BITS & 1
    return PatternBlock(
        features.astype(float), counts["count"].to_numpy(), counts["hash"].to_numpy()
    )


def weighted_sum(bits: str, weights: Sequence[float], offset: float) -> Column:
    """`offset` plus the weights of the bits that are set."""
    terms = (
        f" + {float(weight)!r}D * bit_get({quote_identifier(bits)}[{bit // WORD_BITS}], {bit % WORD_BITS})"
        for bit, weight in enumerate(weights)
    )
    return F.expr(f"{float(offset)!r}D{''.join(terms)}")
