"""Compute corpus-wide counts for the keys in each block.

Most keys occur once and never need to be joined. A block sends six bytes per distinct key and
receives two, so even a key present in every document costs one entry per block. Keys are reduced to
shorter hashes for the shuffle, so counts may be overestimated but are never underestimated.

Keys are shuffled as one row per block and counting shard (the `desk` column). Once the number of
blocks approaches the number of keys per block, each row holds a single key and the aggregation
costs as much as a plain group-by on the key.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import GroupedData

from formloom.llm.arrays import binary_array, flatten_bytes, mix64, find_runs
from formloom.llm.memory import call_and_release_memory
from formloom.llm.tasks import group_by_partition

MAX_KEY_COUNT = 4096
"""Key counts saturate at this value."""


def aggregate_key_counts(
    blocks: GroupedData,
    n_blocks: int,
    count_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
) -> GroupedData:
    """Return corpus-wide key counts to cogroup with the blocks and pass to `lookup_corpus_counts`.

    `count_keys` must return a block's distinct 64-bit keys in ascending order, and their counts.
    """

    def build_partial_counts(block: pa.Table) -> pa.Table:
        keys, counts = count_keys(block)
        order, shard_ids, fingerprints = _route(keys, n_blocks)
        starts, lengths = find_runs(shard_ids[order])
        return pa.table(
            {
                "block": np.full(len(starts), block["block"][0].as_py()),
                "desk": shard_ids[order[starts]],
                "tags": binary_array(fingerprints[order], lengths),
                "counts": binary_array(_clip_counts(counts[order]), lengths),
            }
        )

    partial_counts = blocks.applyInArrow(
        lambda block: call_and_release_memory(build_partial_counts, block),
        "block long, desk long, tags binary, counts binary",
    )
    total_counts = group_by_partition(partial_counts, "desk", n_blocks).applyInArrow(
        _sum_key_counts, "block long, desk long, counts binary"
    )
    return group_by_partition(total_counts, "block", n_blocks)


def lookup_corpus_counts(
    keys: np.ndarray, total_counts: pa.Table, n_blocks: int
) -> np.ndarray:
    """Return the corpus-wide count of each key this block submitted, capped at `MAX_KEY_COUNT`."""
    counts = np.empty(len(keys), np.uint16)
    count_bytes, _ = flatten_bytes(total_counts.sort_by("desk")["counts"])
    counts[_route(keys, n_blocks)[0]] = count_bytes.view(np.uint16)
    return counts


def _route(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort keys by shard, and each key's shard and 32-bit fingerprint."""
    hashes = mix64(keys)
    shard_ids = ((hashes >> 32) % n_shards).astype(np.int64)
    order = np.sort(shard_ids << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    return order, shard_ids, hashes.astype(np.uint32)


def _sum_key_counts(partial_counts: pa.Table) -> pa.Table:
    counts, lengths = flatten_bytes(partial_counts["counts"])
    fingerprints = pa.array(flatten_bytes(partial_counts["tags"])[0].view(np.uint32))
    codes = fingerprints.dictionary_encode().indices.to_numpy()
    totals = _clip_counts(np.bincount(codes, counts.view(np.uint16)))
    totals = binary_array(totals[codes], lengths // totals.itemsize)
    return partial_counts.select(["block", "desk"]).append_column("counts", totals)


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, MAX_KEY_COUNT).astype(np.uint16)
