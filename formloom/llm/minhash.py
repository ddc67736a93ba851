"""Cluster near-duplicate documents with a multi-index Hamming join of MinHash signatures.

Two documents share an edge if their signatures are within the index radius (see `HammingIndex`) and
their full shingle sets meet the Jaccard threshold. Only the connected components are needed, so
pairs already known to be connected are skipped:

1. Deduplicate documents with identical shingle sets, keeping the minimum id as the representative.
2. Bucket the representatives by probe key.
3. Compare each one with a single leader from its buckets. This merges a large cluster with one
   comparison per member, and repeats with new leaders while it prunes enough candidate pairs.
4. In buckets that still span multiple components, compare all cross-component pairs in tiles of
   bounded size. The resulting components match those of an all-pairs comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.llm.arrays import (
    flatten_lists,
    list_array,
    mix64,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    find_runs,
)
from formloom.llm.census import lookup_corpus_counts, aggregate_key_counts
from formloom.llm.corpus import read_corpus
from formloom.llm.groups import components, replicate_to_tiles
from formloom.llm.memory import call_and_release_memory
from formloom.llm.shingles import HammingIndex, meets_jaccard_threshold, shingle_sets
from formloom.llm.tasks import (
    group_by_partition,
    slice_by_size,
    hash_partition_id,
    map_batches,
    num_partitions_for,
    materialize,
)
from formloom.operators.joins import join_by_key
from formloom.sources.scratch import scratch_folder

PART_ROWS = 1024
_KEYS_PER_BLOCK = 1 << 20
_ROWS_PER_TASK = 1 << 15
_SHINGLES_PER_BLOCK = 1 << 20
_PAIRS_PER_BATCH = 1 << 14
# Per member, another leader round costs about as much as this many signature comparisons.
_CHEAP_PAIRS_PER_MEMBER = 256
_CANDIDATES_SCHEMA = "meeting long, doc_id long, partners array<long>"


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    index: HammingIndex = HammingIndex(),
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` (the minimum id in
    its connected component) and `kept` (whether `doc_id` equals `component_id`).

    A match requires a Jaccard similarity of at least `min_percent`; for thresholds below 80, pass
    an `index` with a larger radius. Texts are never truncated. Null, empty and blank texts have no
    shingles and match nothing. See `read_corpus` for id handling. Empty input returns no rows.
    """
    corpus = read_corpus(documents)
    matcher = _Matcher(shingle_words, min_percent, index)
    with scratch_folder(documents.sparkSession, "minhash") as folder:
        schema = (
            "doc_id long, n_shingles long, digest binary, signature array<smallint>"
        )
        signatures = materialize(
            map_batches(corpus.texts, matcher.sign, schema), "signatures", folder
        )
        min_ids = signatures.groupBy("digest").agg(F.min("doc_id").alias("first"))
        duplicates = join_by_key(
            signatures.filter("n_shingles > 0"), min_ids, ["digest"], "inner"
        )
        duplicates = materialize(
            duplicates.filter("doc_id > first").select("doc_id", "first"),
            "copies",
            folder,
        )
        representatives = signatures.filter("n_shingles > 0").join(
            duplicates, "doc_id", "left_anti"
        )

        members = materialize(
            _candidate_bucket_members(representatives, corpus.n_documents, index),
            "members",
            folder,
        )
        candidate_docs = signatures.join(
            members.select("doc_id").distinct(), "doc_id"
        ).drop("digest")
        candidate_docs = materialize(
            candidate_docs.join(corpus.texts, "doc_id"), "involved", folder
        )
        roots = _HammingJoin(candidate_docs, matcher, part_rows, folder).connect(
            members, duplicates
        )
        clusters = signatures.join(roots, "doc_id", "left").select(
            "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
        )
        clusters = materialize(clusters, "near-duplicates")
    return clusters.withColumn("kept", F.expr("doc_id = component_id"))


def _candidate_bucket_members(
    representatives: DataFrame, n_documents: int, index: HammingIndex
) -> DataFrame:
    """Return bucket memberships (`key`, `doc_id`), excluding known singleton buckets."""
    n_blocks = num_partitions_for(n_documents * len(index.probes()), _KEYS_PER_BLOCK)
    partitioned = representatives.select(
        "doc_id", "signature", hash_partition_id(n_blocks, "doc_id").alias("block")
    )
    blocks = group_by_partition(partitioned, "block", n_blocks)

    def count_keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(index.keys(_signature_matrix(block)), return_counts=True)

    def select_shared_keys(block: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        keys = index.keys(_signature_matrix(block))
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        is_shared = (
            lookup_corpus_counts(unique_keys, corpus_counts, n_blocks)[
                inverse.reshape(keys.shape)
            ]
            > 1
        )
        ids = block["doc_id"].take(np.nonzero(is_shared)[0])
        return pa.table({"key": keys[is_shared].view(np.int64), "doc_id": ids})

    key_counts = aggregate_key_counts(blocks, n_blocks, count_keys)
    return blocks.cogroup(key_counts).applyInArrow(
        select_shared_keys, "key long, doc_id long"
    )


@dataclass(frozen=True)
class _HammingJoin:
    """Self-join of bucket members (`key`, `doc_id`). `involved` has their signatures and texts."""

    involved: DataFrame
    matcher: _Matcher
    part_rows: int
    folder: str

    def connect(self, members: DataFrame, edges: DataFrame) -> DataFrame:
        """Return the component `root` of each `doc_id` that is connected to a smaller id."""
        n_blocks = self._text_blocks()
        members = members.withColumn("root", F.col("doc_id"))
        prev_n_pairs = float("inf")
        for iteration in count():
            candidates = self._pairs_with_leaders(members, iteration, n_blocks)
            edges = edges.union(
                self._confirmed(candidates, f"leader-links-{iteration}")
            )
            members = self._unsettled(
                members, components(edges), f"unsettled-{iteration}"
            )
            pairs_per_member = F.when(
                F.col("is_host"), F.col("n_guests") + (F.col("n_hosts") - 1) / 2
            )
            n_members, n_pairs = members.agg(
                F.count("*"), F.sum(pairs_per_member)
            ).first()
            if (
                not _CHEAP_PAIRS_PER_MEMBER * n_members
                < (n_pairs or 0)
                < prev_n_pairs / 2
            ):
                break
            prev_n_pairs = n_pairs
        n_rows = n_members + int(2 * (n_pairs or 0) / self.part_rows)
        candidates = self._pairs_between_components(members, n_rows, n_blocks)
        edges = edges.union(self._confirmed(candidates, "last-links"))
        return components(edges).toDF("doc_id", "root")

    def _text_blocks(self) -> int:
        """Return the number of text blocks for verification, which loads two blocks at a time."""
        n_documents, n_shingles = self.involved.agg(
            F.count("*"), F.sum("n_shingles")
        ).first()
        n_blocks_by_rows = num_partitions_for(n_documents, 4 * self.part_rows)
        return max(
            n_blocks_by_rows, num_partitions_for(n_shingles, _SHINGLES_PER_BLOCK)
        )

    def _pairs_with_leaders(
        self, members: DataFrame, iteration: int, n_blocks: int
    ) -> DataFrame:
        """Pair each document with its most frequent bucket leader from another component."""
        random_rank = F.xxhash64("doc_id", F.lit(iteration))
        leaders = members.groupBy("key").agg(
            F.min_by("doc_id", random_rank).alias("leader"),
            F.min_by("root", random_rank).alias("leader_root"),
        )
        with_leaders = join_by_key(members, leaders, ["key"], "inner").filter(
            "root <> leader_root"
        )
        top_leaders = with_leaders.groupBy("doc_id").agg(
            F.mode("leader", deterministic=True).alias("leader")
        )
        signatures = self.involved.select("doc_id", "signature")
        pairs = top_leaders.join(signatures, "doc_id")
        pairs = join_by_key(
            pairs, signatures.toDF("leader", "other"), ["leader"], "inner"
        )
        hamming_distance = "size(filter(zip_with(signature, other, (a, b) -> a <> b), differs -> differs))"
        within_radius = pairs.filter(
            F.expr(hamming_distance) <= self.matcher.index.radius
        )

        def build_candidates(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
            return _build_candidate_table(
                *(ids.to_numpy() for ids in batch.columns), n_blocks
            ).to_batches()

        return map_batches(
            within_radius.select("doc_id", "leader"),
            build_candidates,
            _CANDIDATES_SCHEMA,
        )

    def _unsettled(self, members: DataFrame, roots: DataFrame, name: str) -> DataFrame:
        """Return members of multi-component buckets. `is_host` marks those outside their bucket's
        largest component.
        """
        roots = roots.toDF("doc_id", "root")
        members = members.select("key", "doc_id").join(roots, "doc_id", "left")
        members = members.withColumn("root", F.coalesce("root", "doc_id"))
        buckets = (
            members.groupBy("key", "root")
            .count()
            .groupBy("key")
            .agg(
                F.max(F.struct("count", "root"))["root"].alias("largest"),
                F.max("count").alias("n_guests"),
                (F.sum("count") - F.max("count")).alias("n_hosts"),
            )
        )
        members = join_by_key(members, buckets.filter("n_hosts > 0"), ["key"], "inner")
        members = members.withColumn("is_host", F.expr("root <> largest")).drop(
            "largest"
        )
        return materialize(members, name, self.folder)

    def _pairs_between_components(
        self, members: DataFrame, n_rows: int, n_blocks: int
    ) -> DataFrame:
        with_signatures = members.join(
            self.involved.select("doc_id", "n_shingles", "signature"), "doc_id"
        )
        tiles = replicate_to_tiles(with_signatures, "doc_id", self.part_rows)
        n_tasks = num_partitions_for(n_rows, _ROWS_PER_TASK)
        matcher = self.matcher
        tiles = tiles.withColumn(
            "task", hash_partition_id(n_tasks, "key", "low", "high")
        )
        return group_by_partition(tiles, "task", n_tasks).applyInArrow(
            lambda table: _build_candidate_table(*matcher.near_pairs(table), n_blocks),
            _CANDIDATES_SCHEMA,
        )

    def _confirmed(self, candidates: DataFrame, name: str) -> DataFrame:
        """Verify candidate pairs on full shingle sets and return edges connecting the matches."""
        grouped_candidates = candidates.groupBy("doc_id", "meeting").agg(
            F.flatten(F.collect_list("partners")).alias("partners")
        )
        matcher = self.matcher
        block_pairs = grouped_candidates.join(
            self.involved.select("doc_id", "text"), "doc_id"
        ).groupBy("meeting")
        edges = block_pairs.applyInArrow(
            lambda table: call_and_release_memory(matcher.confirm, table),
            "one long, other long",
        )
        return materialize(edges, name, self.folder)


def _build_candidate_table(
    left_ids: np.ndarray, right_ids: np.ndarray, n_blocks: int
) -> pa.Table:
    """Group candidate pairs into one row per document and block pair (`meeting`), so each text is
    shuffled only once per block pair.
    """
    blocks = np.sort(
        (mix64(np.stack([left_ids, right_ids])) % n_blocks).astype(np.int64), axis=0
    )
    block_pairs = np.tile(blocks[0] * n_blocks + blocks[1], 2)
    ids = np.concatenate([left_ids, right_ids])
    order = np.lexsort([ids, block_pairs])
    starts, lengths = find_runs(block_pairs[order], ids[order])
    is_left = order < len(left_ids)
    partners = list_array(
        right_ids[order[is_left]],
        np.diff(lengths_to_offsets(is_left)[lengths_to_offsets(lengths)]),
    )
    first_rows = order[starts]
    return pa.table(
        {
            "meeting": block_pairs[first_rows],
            "doc_id": ids[first_rows],
            "partners": partners,
        }
    )


def _signature_matrix(table: pa.Table) -> np.ndarray:
    return flatten_lists(table["signature"])[0].reshape(len(table), -1)


@dataclass(frozen=True)
class _Matcher:
    """Executor-side signature computation, candidate generation and verification."""

    shingle_words: int
    min_percent: int
    index: HammingIndex

    def sign(self, batch: pa.RecordBatch):
        for row_slice in slice_by_size(batch["text"]):
            sets = shingle_sets(batch["text"][row_slice], self.shingle_words)
            signature_values = self.index.sign(sets).ravel()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "signature": list_array(
                        signature_values, np.full(len(sets), self.index.length)
                    ),
                }
            )

    def near_pairs(self, tiles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the cross-component pairs in `tiles` that are within the Hamming radius."""
        sort_columns = ["key", "low", "high", "part"]
        tiles = tiles.sort_by([(name, "ascending") for name in sort_columns])
        keys, low, high, part, ids, roots, sizes = (
            tiles[name].to_numpy()
            for name in (*sort_columns, "doc_id", "root", "n_shingles")
        )
        signatures = _signature_matrix(tiles)
        rows = np.arange(len(tiles))
        tile_ends, part_ends = (
            (starts + lengths).repeat(lengths)
            for starts, lengths in (
                find_runs(keys, low, high),
                find_runs(keys, low, high, part),
            )
        )
        partner_starts = np.where(low == high, rows + 1, part_ends)
        n_partners = tile_ends - partner_starts
        matches = []
        for chunk in slice_by_weight(n_partners, _PAIRS_PER_BATCH):
            pairs = np.stack(
                [
                    rows[chunk].repeat(n_partners[chunk]),
                    concat_ranges(partner_starts[chunk], n_partners[chunk]),
                ]
            )
            pair_sizes = sizes[pairs]
            passes_size_filter = 100 * pair_sizes.min(
                axis=0
            ) >= self.min_percent * pair_sizes.max(axis=0)
            pairs = pairs[:, passes_size_filter & (roots[pairs[0]] != roots[pairs[1]])]
            matches.append(
                pairs[:, self.index.reports(keys[pairs[0]], *signatures[pairs])]
            )
        return tuple(ids[np.concatenate(matches, axis=1)])

    def confirm(self, candidates: pa.Table) -> pa.Table:
        """Check exact Jaccard similarity for the candidates of one block pair, using union-find to
        skip documents that are already connected.
        """
        ids = candidates["doc_id"].to_pylist()
        shingles = dict(zip(ids, shingle_sets(candidates["text"], self.shingle_words)))
        parents = dict(zip(ids, ids))

        def find_root(doc: int) -> int:
            while parents[doc] != doc:
                parents[doc] = doc = parents[parents[doc]]
            return doc

        for doc, partners in zip(ids, candidates["partners"].to_numpy()):
            for partner in partners.tolist():
                doc_root = find_root(doc)
                partner_root = find_root(partner)
                if doc_root != partner_root and meets_jaccard_threshold(
                    shingles[doc], shingles[partner], self.min_percent
                ):
                    parents[doc_root] = partner_root
        edges = np.array(
            [(doc, find_root(doc)) for doc in ids if parents[doc] != doc], np.int64
        )
        return pa.table(list(edges.reshape(-1, 2).T), names=["one", "other"])
