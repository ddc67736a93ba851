"""Exact BM25 search over a whole corpus, using batches of seed documents as queries.

Each index partition scores its unused documents against all seeds and returns its top-k hits. The
merged ranking is truncated where a partition could have omitted a better hit, so it is always an
exact prefix of the full ranking. Callers that need more results search again. A seed that requests
only documents within its token capacity is not scored against much longer ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
    slice_by_weight,
    concat_ranges,
)
from formloom.llm.memory import call_and_release_memory
from formloom.llm.tasks import num_partitions_for, materialize
from formloom.llm.terms import N_TERMS

INDEX_SCHEMA = "doc_id long, n_tokens long, terms binary, weights binary"
# Once the unused documents total at most this many tokens, search on the driver without Spark jobs.
MAX_HELD_TOKENS = 4 << 20
HITS_PER_SEARCH = 1024
# Weights are quantized to multiples of this so that scores do not depend on summation order.
_WEIGHT_UNIT = 2.0**-16
# Integer sums below this are exact in float32. Larger sums are recomputed in float64.
_EXACT_IN_FLOAT32 = 1 << 24
_COMMON_TERMS, _TERMS_PER_PRODUCT = 4096, 256
# Approximate cost of adding one posting list match, in multiplications of a matrix product.
_MATCH_COST = 64
_LIST_WIDTH = 8
_TILE_DOCS = 256
_SMALL_CAPACITY = 64
_HELD_SEEDS_PER_BATCH = 256
_ROW_GROUP_BYTES = 2 << 20
_INDEX_OPTIONS = {
    "parquet.block.size": _ROW_GROUP_BYTES,
    # Otherwise the writer may add 10,000 rows to a row group between size checks.
    "parquet.page.size.row.check.max": 100,
    # The values compress poorly, and every search rereads them.
    "parquet.enable.dictionary": False,
    "compression": "none",
}
_SPLITS_PER_TASK = 24
_NO_HIT = -1
_Rankings = tuple[np.ndarray, np.ndarray | None]


def postings_to_columns(
    terms: np.ndarray, doc_indices: np.ndarray, weights: np.ndarray, n_docs: int
) -> dict[str, pa.Array]:
    """Convert weighted postings to per-document `terms` and `weights` columns."""
    order = np.argsort(doc_indices * N_TERMS + terms)
    lengths = np.bincount(doc_indices, minlength=n_docs)
    return {
        "terms": binary_array(terms[order].astype("<i4"), lengths),
        "weights": binary_array(
            np.ceil(weights[order] / _WEIGHT_UNIT).astype("<i4"), lengths
        ),
    }


def materialize_index(index: DataFrame, folder: str) -> DataFrame:
    """Materialize an `INDEX_SCHEMA` table with small row groups to balance the search tasks.

    Spark splits files by byte range, but each row group is read by a single task.
    """
    return materialize(index, "index", folder, _INDEX_OPTIONS)


@contextmanager
def balanced_input_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to read files in many similarly sized splits.

    Each search task gets the same number of splits. By default Spark creates only a few, and the
    last ones contain only file tails, which would cause stragglers in every search.
    """
    overrides = {
        "spark.sql.files.minPartitionNum": _SPLITS_PER_TASK
        * spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": _ROW_GROUP_BYTES,
    }
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_rows_by_id(table: DataFrame, doc_ids: np.ndarray) -> pa.Table:
    """Collect the rows matching `doc_ids` to the driver, sorted by id."""
    ids_df = table.sparkSession.createDataFrame(pa.table({"doc_id": doc_ids}))
    return (
        table.join(F.broadcast(ids_df), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )


class CorpusSearch:
    """Searches a materialized `INDEX_SCHEMA` table. Document indices follow `doc_id` order.

    The caller clears a document's flag in `unused` to exclude it from later rankings.
    """

    def __init__(self, index: DataFrame):
        doc_lengths = index.select("doc_id", "n_tokens").toArrow().sort_by("doc_id")
        self.doc_ids, self.n_tokens = (
            column.to_numpy() for column in doc_lengths.columns
        )
        self.unused = np.ones(len(doc_lengths), bool)
        self._context = index.sparkSession.sparkContext
        self._index = index.coalesce(
            min(self._context.defaultParallelism, HITS_PER_SEARCH)
        )
        self._depth = num_partitions_for(
            HITS_PER_SEARCH, max(1, self._index.rdd.getNumPartitions())
        )
        self._shared_ids = self._context.broadcast(self.doc_ids)
        self._held = None

    def rankings(
        self,
        seeds: np.ndarray,
        capacities: np.ndarray,
        only_fitting: np.ndarray | bool = False,
    ) -> list[_Rankings]:
        """Return two rankings of unused documents per seed: within its capacity, and overall.

        The overall ranking is None for seeds flagged in `only_fitting`. Each seed must be unused,
        or have been either unused or a seed in the previous search.
        """
        queries = seeds, capacities, np.broadcast_to(only_fitting, len(seeds))
        if self._held is None and self.n_tokens[self.unused].sum() <= MAX_HELD_TOKENS:
            docs_to_cache = np.union1d(seeds, np.flatnonzero(self.unused))
            self._held = call_and_release_memory(
                collect_rows_by_id, self._index, self.doc_ids[docs_to_cache]
            )
        if self._held is None:
            return call_and_release_memory(self._rank, self._search_parts, *queries)
        return [
            ranking
            for chunk in slice_by_weight(np.ones_like(seeds), _HELD_SEEDS_PER_BATCH)
            for ranking in call_and_release_memory(
                self._rank, self._search_held, *(x[chunk] for x in queries)
            )
        ]

    def _rank(
        self,
        search_fn: Callable[..., list[np.ndarray]],
        seeds: np.ndarray,
        capacities: np.ndarray,
        only_fitting: np.ndarray,
    ) -> list[_Rankings]:
        hits = search_fn(self.doc_ids[seeds], capacities, self.unused, only_fitting)
        ranked = _merge_hits(hits, len(self.unused))
        overall = iter(ranked[len(seeds) :])
        return [
            (x, None if skip_overall else next(overall))
            for x, skip_overall in zip(ranked, only_fitting)
        ]

    def _search_held(
        self, seed_ids: np.ndarray, *filters: np.ndarray
    ) -> list[np.ndarray]:
        queries = _get_document_terms(self._held, seed_ids), *filters
        return [
            _search_top_k(
                self._held.to_batches(), self.doc_ids, HITS_PER_SEARCH, *queries
            )
        ]

    def _search_parts(
        self, seed_ids: np.ndarray, *filters: np.ndarray
    ) -> list[np.ndarray]:
        terms = _get_document_terms(
            collect_rows_by_id(self._index.select("doc_id", "terms"), seed_ids),
            seed_ids,
        )
        broadcast_queries = self._context.broadcast((terms, *filters))
        broadcast_ids, k = self._shared_ids, self._depth

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hits = call_and_release_memory(
                _search_top_k, batches, broadcast_ids.value, k, *broadcast_queries.value
            )
            yield pa.record_batch({"hits": binary_array(hits.ravel(), [hits.size])})

        partition_hits = self._index.mapInArrow(
            search_partition, "hits binary"
        ).toArrow()["hits"]
        broadcast_queries.destroy()
        return [
            np.frombuffer(hits.as_buffer(), np.int64).reshape(-1, k)
            for hits in partition_hits
        ]


class _QueryIndex:
    """Inverted index from terms to seeds, plus a dense matrix for the most frequent terms.

    Posting lists are stored in fixed-width rows, which are much faster to gather than
    variable-length lists. The rows are padded with out-of-range seed indices.
    """

    def __init__(self, terms: np.ndarray, lengths: np.ndarray):
        self._n_seeds = len(lengths)
        unique_terms, counts = np.unique(terms, return_counts=True)
        order = np.argsort(-counts)
        # Rank terms by descending frequency. Terms that occur in no seed share the last rank.
        self._ranks = np.full(N_TERMS, len(unique_terms), np.int32)
        self._ranks[unique_terms[order]] = np.arange(len(unique_terms))
        self._counts = np.append(counts[order], 0)
        self._first_rows = lengths_to_offsets(-(-self._counts // _LIST_WIDTH))

        padding = self._n_seeds + np.arange(_LIST_WIDTH)
        padding = padding.astype(np.min_scalar_type(padding[-1]))
        self._lists = np.tile(padding, (self._first_rows[-1], 1))
        # Sort postings by term rank, with the seed index packed into the low bits.
        postings = lengths_to_row_indices(lengths)
        postings += self._ranks[terms] * np.int64(1 << 32)
        postings.sort()
        seeds = postings.astype(padding.dtype)
        self._lists.put(
            concat_ranges(self._first_rows[:-1] * _LIST_WIDTH, self._counts), seeds
        )

        common_counts = self._counts[:_COMMON_TERMS]
        self._matrix = np.zeros((len(common_counts), self._n_seeds), np.uint8)
        self._matrix[
            lengths_to_row_indices(common_counts), seeds[: common_counts.sum()]
        ] = 1

    def scores(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return the document-by-seed score matrix, in units of `_WEIGHT_UNIT`."""
        terms, lengths = _decode_int32_lists(tile["terms"])
        weights = _decode_int32_lists(tile["weights"])[0]
        offsets = lengths_to_offsets(lengths)
        totals = np.add.reduceat(weights, offsets[:-1][lengths > 0], dtype=np.int64)
        score_type = (
            np.int32 if totals.max(initial=0) <= np.iinfo(np.int32).max else np.int64
        )
        ranks = self._ranks.take(terms).astype(np.intp)
        dense_ranks, columns = self._dense_terms(ranks, len(tile))

        sparse_indices = np.flatnonzero(columns == len(dense_ranks))
        sparse_weights = weights.take(sparse_indices).astype(score_type, copy=False)
        scores = self._sum_matches(
            ranks.take(sparse_indices),
            sparse_weights,
            sparse_indices.searchsorted(offsets),
        )
        dense_weights = np.zeros((len(tile), len(dense_ranks) + 1), np.int32)
        columns += np.arange(0, dense_weights.size, dense_weights.shape[1]).repeat(
            lengths
        )
        dense_weights.ravel()[columns] = weights
        for chunk in slice_by_weight(np.ones_like(dense_ranks), _TERMS_PER_PRODUCT):
            _add_product(
                scores, dense_weights[:, chunk], self._matrix[dense_ranks[chunk]]
            )
        return scores

    def _dense_terms(
        self, ranks: np.ndarray, n_docs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms that are faster to score by matrix product, and each posting's column.

        All other terms map to one extra trailing column.
        """
        n_common = len(self._matrix)
        ranks = np.minimum(ranks, n_common)
        n_matches = (
            np.bincount(ranks, minlength=n_common)[:n_common] * self._counts[:n_common]
        )
        dense_ranks = np.flatnonzero(n_matches * _MATCH_COST > n_docs * self._n_seeds)
        columns = np.full(n_common + 1, len(dense_ranks))
        columns[dense_ranks] = np.arange(len(dense_ranks))
        return dense_ranks, columns.take(ranks)

    def _sum_matches(
        self, ranks: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Add each weight to the seeds containing its term. `offsets` marks document boundaries."""
        first_rows = self._first_rows.take(ranks)
        n_rows = self._first_rows[1:].take(ranks) - first_rows
        row_offsets = lengths_to_offsets(n_rows)
        postings = lengths_to_row_indices(n_rows)
        rows = (first_rows - row_offsets[:-1]).take(postings) + np.arange(len(postings))
        weights = weights.take(postings)
        padded_scores = np.zeros(
            (len(offsets) - 1, self._n_seeds + _LIST_WIDTH), weights.dtype
        )
        for doc_scores, (start, stop) in zip(
            padded_scores, pairwise(row_offsets[offsets].tolist())
        ):
            seeds = self._lists.take(rows[start:stop], axis=0).ravel().astype(np.intp)
            np.add.at(doc_scores, seeds, weights[start:stop].repeat(_LIST_WIDTH))
        return padded_scores[:, : self._n_seeds].copy()


def _add_product(
    scores: np.ndarray, weights: np.ndarray, term_matrix: np.ndarray
) -> None:
    """Add `weights @ term_matrix` to `scores` in place, without rounding error."""
    sums = weights.astype(np.float32) @ term_matrix.astype(np.float32)
    if len(inexact_rows := np.flatnonzero(sums.max(axis=1) >= _EXACT_IN_FLOAT32)):
        sums[inexact_rows] = 0
        scores[inexact_rows] += (
            weights[inexact_rows].astype(float) @ term_matrix
        ).astype(scores.dtype)
    scores += sums.astype(scores.dtype)


class _TopKHits:
    """Running top `k` hits per seed, with a buffer for one tile of new candidates.

    Each hit is encoded as one integer that ranks by higher score, then by smaller id. A seed's hits
    are pruned only when its buffer would overflow. The lowest retained score then becomes the
    threshold for new candidates.
    """

    def __init__(self, n_seeds: int, k: int, n_docs: int):
        self._hits = np.full((n_seeds, _TILE_DOCS + k), _NO_HIT)
        self._n_docs = n_docs
        self._n_new, self._floors = np.zeros((2, n_seeds), np.int64)

    def offer(
        self, scores: np.ndarray, doc_indices: np.ndarray, mask: np.ndarray | None
    ) -> None:
        """Add candidates from a tile of scores, optionally filtered by `mask`."""
        n_seeds, width = self._hits.shape
        meets_threshold = scores >= self._floors.clip(
            0, np.iinfo(scores.dtype).max
        ).astype(scores.dtype)
        candidates = np.flatnonzero(
            meets_threshold if mask is None else meets_threshold & mask
        )
        rows, seeds = np.divmod(candidates, n_seeds)
        hits = scores.take(candidates) * np.int64(self._n_docs) + (
            self._n_docs - 1 - doc_indices
        ).take(rows)
        counts = np.bincount(seeds, minlength=n_seeds)
        self._make_room(np.flatnonzero(self._n_new + counts > _TILE_DOCS))
        seed_order = seeds.astype(np.min_scalar_type(n_seeds)).argsort(kind="stable")
        self._hits.put(
            concat_ranges(np.arange(n_seeds) * width + self._n_new, counts),
            hits[seed_order],
        )
        self._n_new += counts

    def best(self) -> np.ndarray:
        self._hits.partition(_TILE_DOCS, axis=1)
        return self._hits[:, _TILE_DOCS:]

    def _make_room(self, seeds: np.ndarray) -> None:
        hits = self._hits[seeds]
        hits.partition(_TILE_DOCS, axis=1)
        hits[:, :_TILE_DOCS] = _NO_HIT
        self._hits[seeds], self._n_new[seeds] = hits, 0
        self._floors[seeds] = hits[:, _TILE_DOCS] // self._n_docs


class _SeedGroup:
    """Seeds that are scored against the same documents, with their running top-k hits."""

    def __init__(
        self,
        terms: pa.Array,
        capacities: np.ndarray,
        only_fitting: bool,
        k: int,
        n_docs: int,
    ):
        self._queries = _QueryIndex(*_decode_int32_lists(terms))
        self._rooms = capacities
        self.fitting = _TopKHits(len(capacities), k, n_docs)
        self.overall = None if only_fitting else _TopKHits(len(capacities), k, n_docs)

    def offer(
        self, batch: pa.RecordBatch, doc_indices: np.ndarray, candidate_rows: np.ndarray
    ) -> None:
        """Score a batch's `candidate_rows`, skipping documents too long to be a hit."""
        n_tokens = batch["n_tokens"].to_numpy()
        if self.overall is None:
            candidate_rows = candidate_rows[
                n_tokens[candidate_rows] <= self._rooms.max()
            ]
        for offset in range(0, len(candidate_rows), _TILE_DOCS):
            rows = candidate_rows[offset : offset + _TILE_DOCS]
            scores = self._queries.scores(batch.take(rows))
            self.fitting.offer(
                scores, doc_indices[rows], n_tokens[rows, None] <= self._rooms
            )
            if self.overall:
                self.overall.offer(scores, doc_indices[rows], None)


def _search_top_k(
    batches: Iterable[pa.RecordBatch],
    doc_ids: np.ndarray,
    k: int,
    seed_terms: tuple[np.ndarray, np.ndarray],
    capacities: np.ndarray,
    unused: np.ndarray,
    only_fitting: np.ndarray | bool = False,
) -> np.ndarray:
    """Return one row per seed of its top `k` hits within capacity, then one per seed overall.

    Seeds flagged in `only_fitting` get no overall row and are bucketed by capacity.
    """
    terms = binary_array(np.asarray(seed_terms[0], "<i4"), seed_terms[1])
    buckets = np.where(only_fitting, np.frexp(capacities.clip(_SMALL_CAPACITY))[1], 0)
    seeds_by_bucket = {
        bucket: np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)
    }
    groups = [
        _SeedGroup(terms.take(seeds), capacities[seeds], bucket > 0, k, len(doc_ids))
        for bucket, seeds in seeds_by_bucket.items()
    ]
    for batch in batches:
        doc_indices = doc_ids.searchsorted(batch["doc_id"].to_numpy())
        # Long documents tend to score high, so scoring them first prunes most later candidates.
        longest_first = np.argsort(-batch["n_tokens"].to_numpy())
        candidate_rows = longest_first[unused[doc_indices[longest_first]]]
        for group in groups:
            group.offer(batch, doc_indices, candidate_rows)
    overall = [group.overall.best() for group in groups if group.overall]
    hits = np.vstack([np.broadcast_to(_NO_HIT, (len(capacities), k)), *overall])
    for seeds, group in zip(seeds_by_bucket.values(), groups):
        hits[seeds] = group.fitting.best()
    return hits


def _merge_hits(partition_hits: list[np.ndarray], n_docs: int) -> list[np.ndarray]:
    """Merge hits into rankings, truncated where a partition could have omitted a better hit.

    Rows are merged one at a time to avoid holding two copies of a batch's hits in memory.
    """
    thresholds = np.max([hits.min(axis=1) for hits in partition_hits], axis=0).clip(0)
    rows = map(np.concatenate, zip(*partition_hits))
    index_dtype = np.min_scalar_type(-n_docs)
    return [
        (n_docs - 1 - np.sort(hits[hits >= threshold])[::-1] % n_docs).astype(
            index_dtype
        )
        for hits, threshold in zip(rows, thresholds)
    ]


def _get_document_terms(
    rows: pa.Table, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _decode_int32_lists(
        rows["terms"].take(rows["doc_id"].to_numpy().searchsorted(doc_ids))
    )


def _decode_int32_lists(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    values, n_bytes = flatten_bytes(column)
    return values.view("<i4"), n_bytes // 4
