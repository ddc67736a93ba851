"""Pack documents into training sequences, each filled with lexically related documents.

Based on Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization"
(2023). Batches of seed documents query a corpus-wide BM25 index, then each seed's window is filled
greedily with the top unused hits. A window that runs out of hits stays open and is queried again in
the next batch, so it never falls back to a lower-ranked neighbour. Cost is O(seeds * documents).
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.llm.arrays import (
    binary_array,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
)
from formloom.llm.corpus import read_corpus, sanitize_text
from formloom.llm.memory import call_and_release_memory
from formloom.llm.retrieval import (
    INDEX_SCHEMA,
    CorpusSearch,
    balanced_input_splits,
    postings_to_columns,
    materialize_index,
)
from formloom.llm.tasks import (
    group_by_partition,
    slice_by_size,
    map_batches,
    aggregate_counts,
)
from formloom.llm.terms import N_TERMS, build_postings
from formloom.llm.vocabularies import vocabulary_path
from formloom.llm.word_tokens import get_word_tokenizer
from formloom.llm.words import split_words
from formloom.sources.scratch import scratch_folder, scratch_path
from formloom.sources.storage import escape_glob_path

SHARD_BYTES = 4 << 20
# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75
_SEEDS_PER_SHARD, _MAX_SEEDS = 16, 2048
# A window with less than this fraction free benefits from searching only short documents.
_NEARLY_FULL_FREE_FRACTION = 1 / 8
_PLACEMENT_COLUMNS = ("start", "length", "sequence_id", "offset")
_PLAN_SCHEMA = ", ".join(f"{name} long" for name in ("doc_id", *_PLACEMENT_COLUMNS))
_PIECES_PER_WRITE = 100_000


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    eos_id: int,
    window_size: int = 4096,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `window_size` tokens.

    Returns one row per document piece: `doc_id`, `start` and `length` within the document's tokens,
    the token `ids` as little-endian 32-bit integers, `doc_tokens`, and the assigned `sequence_id`
    and `offset`. Each token appears in exactly one sequence. Sequences are grouped into one shard
    per `shard_bytes` of the corpus. Documents never span shards, and sharding does not restrict
    the search. Every sequence is full except the last of each shard.

    `tokenizer` is a `tokenizers` file that drops whitespace. `eos_id` is appended to each document,
    so a null or empty text yields only that token. Score ties go to the smaller id. See
    `read_corpus` for id handling. Empty input returns no rows.
    """
    tokenizer_path = vocabulary_path(tokenizer)
    get_word_tokenizer(
        tokenizer_path
    )  # Fail fast on an unsupported file, before any job starts.
    corpus = read_corpus(documents)
    texts = corpus.texts.withColumn("text", sanitize_text())

    spark = documents.sparkSession
    statistics = spark.sparkContext.broadcast(
        TermStatistics.of(texts, corpus.n_documents)
    )
    term_ids = spark.sparkContext.broadcast(statistics.value.term_numbers())

    def build_posting_columns(text: pa.Array) -> dict[str, pa.Array]:
        terms, docs, weights = _weighted_postings(text, *statistics.value)
        return postings_to_columns(term_ids.value[terms], docs, weights, len(text))

    def index_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in slice_by_size(batch["text"]):
            chunk = batch[row_slice]
            words = split_words(chunk["text"])
            word_ids = get_word_tokenizer(tokenizer_path).ids(words.distinct)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": words.total(word_ids.value_lengths().to_numpy()) + 1,
                    **build_posting_columns(chunk["text"]),
                }
            )

    def split_documents(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in slice_by_size(batch["text"]):
            yield _tokenize_and_split(batch[row_slice], tokenizer_path, eos_id)

    def finalize_shard(pieces: pa.Table) -> pa.Table:
        return _pack_remaining_pieces(pieces, statistics.value, window_size)

    plan_path = scratch_path(spark, "packing-plan")
    n_shards = corpus.n_blocks(shard_bytes)
    with scratch_folder(spark, "packing") as folder:
        index = materialize_index(map_batches(texts, index_batch, INDEX_SCHEMA), folder)
        with balanced_input_splits(spark):
            planner = _PackingPlanner(CorpusSearch(index), window_size, n_shards)
            for pieces in planner.plan():
                spark.createDataFrame(pieces, _PLAN_SCHEMA).write.mode(
                    "append"
                ).parquet(plan_path)
    if len(remaining := planner.loose_pieces()):
        remaining_df = texts.join(
            F.broadcast(spark.createDataFrame(remaining, _PLAN_SCHEMA)), "doc_id"
        )
        shards = group_by_partition(
            remaining_df,
            "sequence_id",
            min(n_shards, spark.sparkContext.defaultParallelism),
        )
        shards.applyInArrow(finalize_shard, _PLAN_SCHEMA).write.mode("append").parquet(
            plan_path
        )
    placements = spark.read.schema(_PLAN_SCHEMA).parquet(escape_glob_path(plan_path))
    placements = placements.groupBy("doc_id").agg(
        F.collect_list(F.struct(*_PLACEMENT_COLUMNS)).alias("places")
    )
    return map_batches(
        texts.join(placements, "doc_id"),
        split_documents,
        "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long",
    )


def _pack_remaining_pieces(
    pieces: pa.Table, statistics: TermStatistics, window_size: int
) -> pa.Table:
    """Pack a shard's remaining pieces into sequences numbered from their `sequence_id`."""
    pieces = pieces.sort_by("doc_id")
    index = Bm25Index(pieces["text"], *statistics)
    rows, relative_starts, lengths = np.array(
        [*fill_windows(index, pieces["length"].to_numpy(), window_size)]
    ).T
    sequences, offsets = np.divmod(lengths_to_offsets(lengths)[:-1], window_size)
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(rows),
            "start": pieces["start"].to_numpy()[rows] + relative_starts,
            "length": lengths,
            "sequence_id": pieces["sequence_id"].to_numpy()[rows] + sequences,
            "offset": offsets,
        }
    )


def _tokenize_and_split(
    batch: pa.RecordBatch, tokenizer_path: str, eos_id: int
) -> pa.RecordBatch:
    """Tokenize each `text` and return one row per placement in its `places` column."""
    words = split_words(batch["text"])
    word_ids = get_word_tokenizer(tokenizer_path).ids(words.distinct)
    n_tokens = words.total(word_ids.value_lengths().to_numpy())
    ids = np.insert(
        flatten_lists(word_ids.take(words.codes))[0], np.cumsum(n_tokens), eos_id
    )
    n_tokens += 1

    docs = lengths_to_row_indices(batch["places"].value_lengths().to_numpy())
    placements = batch["places"].flatten()
    starts, lengths, sequences, offsets = (
        placements.field(name).to_numpy() for name in _PLACEMENT_COLUMNS
    )
    flat_starts = lengths_to_offsets(n_tokens)[docs] + starts
    packed_ids = np.concatenate(
        [ids[start : start + n] for start, n in zip(flat_starts, lengths)]
    ).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(docs),
            "start": starts,
            "length": lengths,
            "ids": binary_array(packed_ids, lengths),
            "doc_tokens": n_tokens[docs],
            "sequence_id": sequences,
            "offset": offsets,
        }
    )


class TermStatistics(NamedTuple):
    """IDF (`rarity`) of `N_TERMS` terms and mean document length: 4 MB for any corpus size."""

    rarity: np.ndarray
    mean_words: float

    @classmethod
    def of(cls, texts: DataFrame, n_documents: int) -> TermStatistics:
        counts = aggregate_counts(texts.select("text"), _count_terms, N_TERMS + 1)
        doc_freqs = counts[:-1]
        idf = np.log1p((n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), max(1, counts[-1]) / max(1, n_documents))

    def term_numbers(self) -> np.ndarray:
        """Assign term ids by descending document frequency to improve lookup locality."""
        term_ids = np.empty(N_TERMS, np.int32)
        term_ids[self.rarity.argsort(kind="stable")] = np.arange(
            N_TERMS, dtype=np.int32
        )
        return term_ids


@dataclass
class _Window:
    """A partially filled sequence. Its pieces are (document, start, length) tuples.

    `best` caches the seed's top hits of any length. Scores never change, so the first unused hit
    is still the best in the corpus in later batches.
    """

    shard: int
    seed: int
    room: int
    pieces: list[tuple[int, int, int]]
    best: np.ndarray | None = None


class _PackingPlanner:
    """Assigns pieces to sequences using the `fill_windows` strategy over all unused documents."""

    def __init__(self, search: CorpusSearch, window_size: int, n_shards: int):
        self._search, self._window = search, window_size
        self._n_tokens = search.n_tokens
        self._unused = search.unused
        self._n_seeds = min(_SEEDS_PER_SHARD * n_shards, _MAX_SEEDS)
        self._shards = cycle(range(n_shards))
        self._n_laid = [0] * n_shards
        self._by_length = np.argsort(search.n_tokens)
        self._n_passed = 0
        self._laid, self._waiting = array("q"), []

    def plan(self) -> Iterator[pa.Table]:
        """Yield the piece placements of all full windows in tables of bounded size."""
        while self._unused.any():
            call_and_release_memory(self._advance)
            if len(self._laid) >= _PIECES_PER_WRITE * (1 + len(_PLACEMENT_COLUMNS)):
                yield self._hand_over()
        yield self._hand_over()

    def loose_pieces(self) -> pa.Table:
        """Return the pieces of open windows, each at the start of its shard's next sequence."""
        for window in self._waiting:
            for piece in window.pieces:
                self._note(window.shard, *piece)
        return self._hand_over()

    def _advance(self) -> None:
        """Query one batch of seeds and fill their windows with the hits."""
        pending = self._waiting
        new_seeds = np.flatnonzero(self._unused)[
            : self._n_seeds - len(pending)
        ].tolist()
        seeds = [x.seed for x in pending] + new_seeds
        capacities = [x.room for x in pending] + [
            -self._n_tokens[x] % self._window for x in new_seeds
        ]
        only_fitting = [self._lacks_only_short_hits(x) for x in pending] + [
            False
        ] * len(new_seeds)
        rankings = self._search.rankings(
            *map(np.array, (seeds, capacities, only_fitting))
        )
        windows = [self._fill(x, *ranking) for x, ranking in zip(pending, rankings)]
        for seed, ranking in zip(new_seeds, rankings[len(pending) :]):
            if self._unused[seed] and (
                new_window := self._open(next(self._shards), seed, 0)
            ):
                windows.append(self._fill(new_window, *ranking))
        self._waiting = [x for x in windows if x]

    def _lacks_only_short_hits(self, window: _Window) -> bool:
        """Return whether a window is nearly full and still has an unused cached hit to split."""
        if (
            window.best is None
            or window.room >= self._window * _NEARLY_FULL_FREE_FRACTION
        ):
            return False
        return self._unused[window.best].any()

    def _open(self, shard: int, seed: int, start: int) -> _Window | None:
        """Place a document's window-sized pieces and open a new window for any remainder."""
        self._unused[seed] = False
        n_full, remainder = divmod(self._n_tokens[seed] - start, self._window)
        self._lay(
            shard,
            [(seed, start + n * self._window, self._window) for n in range(n_full)],
        )
        last_piece = seed, start + n_full * self._window, remainder
        return (
            _Window(shard, seed, self._window - remainder, [last_piece])
            if remainder
            else None
        )

    def _fill(
        self, window: _Window, fitting_hits: np.ndarray, top_hits: np.ndarray | None
    ) -> _Window | None:
        """Fill a window with hits. Return it if still open, else the overflow window, if any."""
        top_hits = window.best = window.best if top_hits is None else top_hits
        while window.room:
            if self._any_fits(window.room):
                hits = fitting_hits[
                    self._unused[fitting_hits]
                    & (self._n_tokens[fitting_hits] <= window.room)
                ]
            else:
                hits = top_hits[self._unused[top_hits]]
            if not len(hits):
                return window
            doc = hits[0]
            length = min(window.room, self._n_tokens[hits[0]])
            self._unused[doc] = False
            window.pieces.append((doc, 0, length))
            window.room -= length
        self._lay(window.shard, window.pieces)
        return self._open(window.shard, doc, length)

    def _any_fits(self, capacity: int) -> bool:
        for doc in self._by_length[self._n_passed :]:
            if self._unused[doc]:
                return self._n_tokens[doc] <= capacity
            self._n_passed += 1
        return False

    def _lay(self, shard: int, pieces: list[tuple[int, int, int]]) -> None:
        for doc, start, length in pieces:
            self._note(shard, doc, start, length)
            self._n_laid[shard] += length

    def _note(self, shard: int, doc: int, start: int, length: int) -> None:
        sequence, offset = divmod(self._n_laid[shard], self._window)
        doc_id = self._search.doc_ids[doc]
        self._laid.extend((doc_id, start, length, (shard << 32) + sequence, offset))

    def _hand_over(self) -> pa.Table:
        placements, self._laid = np.array(self._laid, np.int64).reshape(
            -1, 1 + len(_PLACEMENT_COLUMNS)
        ), array("q")
        return pa.table(dict(zip(("doc_id", *_PLACEMENT_COLUMNS), placements.T)))


class Bm25Index:
    """An inverted index over a small set of texts, each of which can also serve as a query."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, idf: np.ndarray, mean_words: float
    ):
        terms, self._docs, self._weights = _weighted_postings(texts, idf, mean_words)
        self._starts, self._lengths = find_runs(terms)
        posting_list_ids = np.arange(len(self._starts)).repeat(self._lengths)
        self._queries = np.sort(self._docs * N_TERMS + posting_list_ids) % N_TERMS
        self._query_offsets = lengths_to_offsets(
            np.bincount(self._docs, minlength=len(texts))
        )
        self._n_docs = len(texts)

    def scores(self, seed: int) -> np.ndarray:
        """Return each document's BM25 score, using the seed's distinct terms as the query."""
        posting_list_ids = self._queries[
            self._query_offsets[seed] : self._query_offsets[seed + 1]
        ]
        hits = concat_ranges(
            self._starts[posting_list_ids], self._lengths[posting_list_ids]
        )
        return np.bincount(
            self._docs.take(hits), self._weights.take(hits), self._n_docs
        )


def fill_windows(
    index: Bm25Index, n_tokens: np.ndarray, window_size: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (document, start, length) pieces in packing order.

    Each window starts with its seed, followed by the seed's top unused neighbours that fit whole.
    If none fits, the best remaining document is split to fill the window, and its remainder seeds
    the next one.
    """
    remaining = n_tokens.copy()
    doc = 0
    while remaining.any():
        doc = seed = doc if remaining[doc] else int(np.argmax(remaining > 0))
        scores = index.scores(seed) if remaining[seed] < window_size else None
        capacity = window_size
        while True:
            length = min(capacity, remaining[doc])
            yield doc, n_tokens[doc] - remaining[doc], length
            remaining[doc] -= length
            capacity -= length
            unused = remaining > 0
            if not capacity or not unused.any():
                break
            fits = unused & (remaining <= capacity)
            doc = int(np.argmax(np.where(fits if fits.any() else unused, scores, -1)))


def _weighted_postings(
    texts: pa.Array | pa.ChunkedArray, idf: np.ndarray, mean_words: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (term, document, BM25 weight) arrays sorted by term."""
    terms, docs, term_freqs = build_postings(texts)
    length_norm = K1 * (1 - B + B * np.bincount(docs, term_freqs) / mean_words)
    return (
        terms,
        docs,
        idf[terms] * term_freqs * (K1 + 1) / (term_freqs + length_norm[docs]),
    )


def _count_terms(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    """Accumulate document frequencies in `counts`, and the total word count in its last element."""
    for row_slice in slice_by_size(batch["text"]):
        terms, _, term_freqs = build_postings(batch["text"][row_slice])
        np.add.at(counts, terms, 1)
        counts[-1] += term_freqs.sum()
