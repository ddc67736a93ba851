"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from formloom.llm import queries
from formloom.llm.minhash import find_near_duplicates
from formloom.llm.shingles import HammingIndex, shingle_sets
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import get_data_dir

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def brute_force_components(
    texts: dict[int, str | None], n_words: int
) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - n_words + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + n_words]) for i in starts}
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    )
    roots = support.reference_component_roots(shingles, edges)
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def test_clusters_match_brute_force(spark, monkeypatch):
    # Force several rounds of leader matching, even on this small corpus.
    monkeypatch.setattr("formloom.llm.minhash._CHEAP_PAIRS_PER_MEMBER", 0)
    base_text = generate_text(150, 1)
    chain_words = generate_text(400, 2).split()
    long_text = generate_text(60_000, 3)
    threshold_words = generate_text(13, 4).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(base_text, seed % 8, seed) for seed in range(160)),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 300, 9)),
        *(
            f"{generate_text(60, 5)} {generate_text(4 + seed % 30, seed)}"
            for seed in range(100, 190)
        ),
        *(" ".join(threshold_words[:n_words]) for n_words in (13, 11, 9)),
        long_text,
        apply_random_edits(long_text, 100, 0),
        f"{long_text[:200_000]} {generate_text(30_000, 6)}",
    ]
    random.Random(0).shuffle(texts)
    corpus = dict(enumerate(texts, start=-20))
    result_df = find_near_duplicates(
        make_documents_df(spark, support.with_edge_case_ids(corpus)), 4, part_rows=16
    )
    assert collect_by_id(result_df, *COLUMNS) == brute_force_components(corpus, 4)


def test_report_matches_brute_force(spark):
    report_df = queries.near_duplicate_clusters(spark, get_data_dir("sf0.001"))
    assert collect_by_id(report_df, *COLUMNS) == brute_force_components(
        support.read_stored_texts(), 4
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(6, 8, 2, 4), HammingIndex(9, 3, 0, 1)]
)
def test_every_pair_within_radius_is_reported_once(index):
    rng = np.random.default_rng(0)
    # In the worst case, the mismatches are spread evenly across the chunks.
    even_positions = np.arange(index.length).reshape(index.n_chunks, -1).T.ravel()
    for positions in [
        even_positions,
        *(rng.permutation(index.length) for _ in range(100)),
    ]:
        for distance in (0, index.radius, index.radius + 1):
            pair = np.tile(
                rng.integers(0, 1 << index.bits, index.length), (2, 1)
            ).astype(np.int16)
            pair[1, positions[:distance]] ^= 1
            shared_keys = np.intersect1d(*index.keys(pair)).view(np.int64)
            matches = index.reports(
                shared_keys, *(np.tile(row, (len(shared_keys), 1)) for row in pair)
            )
            assert len(matches) == (distance <= index.radius)


def test_signature_distances_at_threshold_are_binomial():
    index = HammingIndex()
    texts = [
        " ".join(generate_text(54, seed).split()[:n])
        for seed in range(2000)
        for n in (54, 44)
    ]
    signatures = index.sign(shingle_sets(pa.array(texts), 5))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * index.length, rel=0.02)
    assert distances.var() == pytest.approx(0.16 * index.length, rel=0.15)
    assert distances.max() <= index.radius
