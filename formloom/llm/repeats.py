"""Deduplicate substrings across documents using sharded suffix arrays.

A corpus is too large for a single suffix array, so identical windows are colocated first:

1. Shuffle the texts once into blocks and split them into anchored fragments (see `fragments`).
   Among exact duplicates only the first is searched, since it contains every window of the others.
2. Count anchors across the corpus. Only fragments whose anchor occurs in at least two documents
   can contain a duplicate.
3. Hash-partition the remaining fragments into bins by anchor. To avoid skew from frequent passages,
   hot anchors are split into single windows and each block emits identical fragments only once.
4. Use each bin's Burrows-Wheeler transform to find the intervals of suffixes that share a full
   window as a prefix (see `burrows_wheeler`). Mark that window for removal in every document of
   the interval except the one with the smallest id.
5. Shuffle the marked spans back to their blocks and remove them from the texts.

Exact duplicates are identified by SHA-256. All other hashes only decide where bytes are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.llm import arrays
from formloom.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from formloom.llm.burrows_wheeler import bounded_lcp_array, transform
from formloom.llm.census import (
    MAX_KEY_COUNT,
    lookup_corpus_counts,
    aggregate_key_counts,
)
from formloom.llm.corpus import read_corpus
from formloom.llm.fragments import Fragments, find_fragments
from formloom.llm.memory import call_and_release_memory
from formloom.llm.tasks import group_by_partition, hash_partition_id, materialize
from formloom.llm.words import hash_words
from formloom.operators.joins import join_by_key

BLOCK_BYTES = 8 << 20
_BINS_PER_SHARD = 1024
_INDEX_BYTES = (1 << 16) - 2
_NO_DOC_ID = np.iinfo(np.int64).max


def remove_duplicate_spans(
    documents: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove spans of at least `min_bytes` bytes that also occur in a document with a smaller id.

    Returns one row per document: `doc_id`, `n_bytes`, the removed `spans` (`start` and exclusive
    `stop` as UTF-8 byte offsets; sorted, disjoint and non-adjacent) and the `remainder` as bytes.
    Duplicates are detected on the original input, and repeats within a single document are kept.
    With `whole_characters`, spans are extended to character boundaries so that the remainder can
    be cast to a string.

    Null, empty and short texts have nothing removed; a later exact duplicate of any other text is
    removed in full. See `read_corpus` for how ids are handled. Empty input gives an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    corpus = read_corpus(documents)
    n_blocks = corpus.n_blocks(block_bytes)
    finder = _DuplicateSpanFinder(min_bytes, whole_characters, n_blocks)
    block_id = hash_partition_id(n_blocks, "doc_id")

    texts_df = corpus.texts.unionByName(
        _find_exact_duplicates(corpus.texts, min_bytes), allowMissingColumns=True
    )
    blocks = group_by_partition(
        texts_df.withColumn("block", block_id), "block", n_blocks
    )
    fragments_df = blocks.cogroup(
        aggregate_key_counts(blocks, n_blocks, finder.count_anchors)
    ).applyInArrow(
        lambda texts, key_counts: call_and_release_memory(
            finder.shared_fragments, texts, key_counts
        ),
        "doc_id long, start int, stop int, bin long, content binary",
    )
    shard_id = F.expr(f"bin DIV {_BINS_PER_SHARD}")
    spans_df = group_by_partition(
        fragments_df.withColumn("shard", shard_id), "shard", n_blocks
    ).applyInArrow(
        lambda shard: call_and_release_memory(finder.repeated_spans, shard),
        "doc_id long, start int, stop int",
    )
    spans_by_block = group_by_partition(
        spans_df.withColumn("block", block_id), "block", n_blocks
    )
    return blocks.cogroup(spans_by_block).applyInArrow(
        lambda texts, spans: call_and_release_memory(finder.cut_spans, texts, spans),
        "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, remainder binary",
    )


def _find_exact_duplicates(texts_df: DataFrame, min_bytes: int) -> DataFrame:
    digests_df = texts_df.filter(F.octet_length("text") >= min_bytes).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest")
    )
    min_ids_df = digests_df.groupBy("digest").agg(F.min("doc_id").alias("first"))
    duplicates_df = join_by_key(digests_df, min_ids_df, ["digest"], "inner").filter(
        "doc_id > first"
    )
    return materialize(duplicates_df.select("doc_id"), "copies")


class _Block:
    """A block's texts as one byte array, in id order. Null-text rows flag exact duplicates."""

    def __init__(self, rows: pa.Table):
        texts = rows.drop_null().sort_by("doc_id")
        self.ids = texts["doc_id"].to_numpy()
        self.is_copy = np.isin(self.ids, rows["doc_id"].filter(rows["text"].is_null()))
        self.data, self.lengths = flatten_bytes(texts["text"])
        self.offsets = lengths_to_offsets(self.lengths)

    def fragments(self, window: int) -> Fragments:
        fragments = find_fragments(self.data, self.lengths, window)
        return fragments.take(~self.is_copy[fragments.texts])


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    """Executor-side steps of `remove_duplicate_spans`."""

    window: int
    whole_characters: bool
    n_blocks: int

    def count_anchors(self, texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's distinct anchors and their document frequencies within the block."""
        block = _Block(texts)
        fragments = block.fragments(self.window)
        anchors, codes = np.unique(fragments.anchors, return_inverse=True)
        anchor_doc_keys = np.sort(codes * len(block.ids) + fragments.texts)
        return anchors, np.bincount(
            anchor_doc_keys[find_runs(anchor_doc_keys)[0]] // len(block.ids)
        )

    def shared_fragments(self, texts: pa.Table, key_counts: pa.Table) -> pa.Table:
        """Return a block's duplicate candidates. Confirmed duplicates have null `content`."""
        block = _Block(texts)
        fragments = block.fragments(self.window)
        anchors, codes = np.unique(fragments.anchors, return_inverse=True)
        counts = lookup_corpus_counts(anchors, key_counts, self.n_blocks)
        hot_anchors = anchors[counts == MAX_KEY_COUNT]

        fragments, _, duplicates = self._first_copies(
            block, fragments.take(counts[codes] > 1)
        )
        fragments = fragments.cut(
            np.where(np.isin(fragments.anchors, hot_anchors), 1, self.window)
        )
        fragments, contents, window_duplicates = self._first_copies(block, fragments)
        is_hot = np.isin(fragments.anchors, hot_anchors)
        fragments.anchors[is_hot] = hash_words(contents.filter(is_hot))

        duplicates = Fragments(*map(np.concatenate, zip(duplicates, window_duplicates)))
        confirmed_spans = _merge_spans(
            duplicates.texts, duplicates.starts, self._stops(duplicates)
        )
        doc_indices, starts, stops = map(
            np.concatenate,
            zip(
                (fragments.texts, fragments.starts, self._stops(fragments)),
                confirmed_spans,
            ),
        )
        keys = np.concatenate(
            [fragments.anchors, block.ids[confirmed_spans[0]].view(np.uint64)]
        )
        bins = arrays.mix64(keys) % (self.n_blocks * _BINS_PER_SHARD)
        doc_offsets = block.offsets[doc_indices]
        return (
            _span_table(
                block.ids[doc_indices], starts - doc_offsets, stops - doc_offsets
            )
            .append_column("bin", pa.array(bins.astype(np.int64)))
            .append_column(
                "content", [contents, pa.nulls(len(confirmed_spans[0]), pa.binary())]
            )
        )

    def _stops(self, fragments: Fragments) -> np.ndarray:
        return fragments.starts + fragments.n_windows + self.window - 1

    def _first_copies(
        self, block: _Block, fragments: Fragments
    ) -> tuple[Fragments, pa.Array, Fragments]:
        """Return fragments not in the block's earlier texts, their contents, and the duplicates."""
        contents = fragments.contents(block.data, self.window)
        codes = contents.dictionary_encode().indices.to_numpy()
        is_first = fragments.texts == _min_by_key(codes, fragments.texts)[codes]
        return (
            fragments.take(is_first),
            contents.filter(is_first),
            fragments.take(~is_first),
        )

    def repeated_spans(self, shard: pa.Table) -> pa.Table:
        """Find the duplicate spans in a shard's fragments, building one index per batch of bins."""
        is_confirmed = shard["content"].is_null()
        spans = [shard.filter(is_confirmed).select(["doc_id", "start", "stop"])]
        shard = shard.drop_null().sort_by("bin")
        doc_ids, starts, bins = (
            shard[name].to_numpy() for name in ("doc_id", "start", "bin")
        )
        contents = arrays.as_contiguous_array(shard["content"])
        codes = contents.dictionary_encode().indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        bin_offsets = lengths_to_offsets(find_runs(bins)[1])
        bin_bytes = np.diff(
            lengths_to_offsets(flatten_bytes(contents)[1] * is_first)[bin_offsets]
        )
        for bin_slice in arrays.slice_by_weight(bin_bytes, _INDEX_BYTES):
            rows = slice(bin_offsets[bin_slice.start], bin_offsets[bin_slice.stop])
            spans.append(
                self._search_index(contents[rows], doc_ids[rows], starts[rows])
            )
        return pa.concat_tables(spans).combine_chunks()

    def _search_index(
        self, contents: pa.Array, doc_ids: np.ndarray, starts: np.ndarray
    ) -> pa.Table:
        """Index the distinct fragments and return spans of windows found in an earlier document."""
        encoded = contents.dictionary_encode()
        codes = encoded.indices.to_numpy()
        data, lengths = flatten_bytes(encoded.dictionary)
        offsets = lengths_to_offsets(lengths)[:-1]
        n_windows = lengths - self.window + 1
        min_doc_ids = np.full(len(data) + 1, _NO_DOC_ID)
        min_doc_ids[concat_ranges(offsets, n_windows)] = _min_by_key(
            codes, doc_ids
        ).repeat(n_windows)

        suffix_array, bwt = transform(data)
        interval_starts = np.flatnonzero(
            bounded_lcp_array(bwt, self.window) < self.window
        )
        interval_min_ids = np.minimum.reduceat(
            min_doc_ids[suffix_array], interval_starts
        )
        min_doc_ids[suffix_array] = interval_min_ids.repeat(
            np.diff(interval_starts, append=len(suffix_array))
        )

        rows = arrays.lengths_to_row_indices(n_windows[codes])
        positions = concat_ranges(offsets[codes], n_windows[codes])
        is_duplicate = min_doc_ids[positions] < doc_ids[rows]
        rows = rows[is_duplicate]
        positions = positions[is_duplicate]
        run_starts, run_lengths = find_runs(rows, positions - np.arange(len(positions)))
        rows = rows[run_starts]
        span_starts = starts[rows] + positions[run_starts] - offsets[codes[rows]]
        return _span_table(
            doc_ids[rows], span_starts, span_starts + run_lengths + self.window - 1
        )

    def cut_spans(self, texts: pa.Table, spans: pa.Table) -> pa.Table:
        block = _Block(texts)
        full_doc_spans = _span_table(
            block.ids, np.zeros_like(block.lengths), block.lengths
        )
        spans = pa.concat_tables(
            [spans, full_doc_spans.filter(block.is_copy)], promote_options="default"
        )
        doc_indices = np.searchsorted(block.ids, spans["doc_id"].to_numpy())
        starts, stops = (
            block.offsets[doc_indices] + spans[name].to_numpy()
            for name in ("start", "stop")
        )
        if self.whole_characters:
            is_continuation = np.append(block.data & 0xC0 == 0x80, False)
            is_continuation[block.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                stops = stops + is_continuation[stops]
        doc_indices, starts, stops = _merge_spans(doc_indices, starts, stops)

        boundaries = np.column_stack([starts, stops]).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(block.data))
        remainder = block.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        n_removed = np.bincount(doc_indices, stops - starts, len(block.ids)).astype(
            np.int64
        )
        doc_offsets = block.offsets[doc_indices]
        removed_spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, stops - doc_offsets], ["start", "stop"]
        )
        return pa.table(
            {
                "doc_id": block.ids,
                "n_bytes": block.lengths,
                "spans": arrays.list_array(
                    removed_spans, np.bincount(doc_indices, minlength=len(block.ids))
                ),
                "remainder": arrays.binary_array(remainder, block.lengths - n_removed),
            }
        )


def _min_by_key(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(codes.max(initial=-1) + 1, _NO_DOC_ID)
    np.minimum.at(min_values, codes, values)
    return min_values


def _merge_spans(
    doc_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document of a block."""
    order = np.argsort(starts)
    doc_indices = doc_indices[order]
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    run_starts, run_lengths = find_runs(
        doc_indices, np.cumsum(starts > np.roll(max_stops, 1))
    )
    return (
        doc_indices[run_starts],
        starts[run_starts],
        max_stops[run_starts + run_lengths - 1],
    )


def _span_table(doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
        }
    )
