"""Tests for the range join, checked against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from formloom.llm import queries
from formloom.llm.range_join import VoronoiCells, find_similar_vectors
from tests.llm import support
from tests.llm.support import collect_by_id
from tests.support import get_data_dir

COLUMNS = "vec_id", "n_links", "component_id", "kept"


def make_vectors_df(spark, rows: list[tuple]):
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "embedding": pa.array([vector for _, vector in rows], pa.list_(pa.float64())),
    }
    return support.with_clashing_columns(spark, columns)


def brute_force_components(rows: dict[int, list | None]) -> dict[int, tuple]:
    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector)
        for vec_id, vector in rows.items()
        if vector and None not in vector and 0 < math.hypot(*vector) < math.inf
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.95
    ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = support.reference_component_roots(rows, edges)
    return {
        vec_id: (degrees[vec_id], root, root == vec_id)
        for vec_id, root in roots.items()
    }


def test_join_across_cells_and_tiles_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    invalid = [
        None,
        [],
        [0.0] * 5,
        [1, None, 1, 1, 1],
        [1, math.nan, 1, 1, 1],
        [-math.inf, 1, 1, 1, 1],
    ]
    vectors = [
        *rng.normal(size=(600, 5)).tolist(),
        *rng.normal(1, 0.2, size=(200, 5)).tolist(),
        *rng.normal(size=(40, 2)).tolist(),
        *rng.normal(1, 0.3, size=(30, 9)).tolist(),
        *[[1.0] * 5] * 100,
        *invalid * 2,
        [1e200] * 5,
        [1e-200] * 5,
    ]
    rows = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))
    first = next(iter(rows.items()))
    df = make_vectors_df(
        spark, [*rows.items(), first, (first[0], None), (None, first[1])]
    )
    assert collect_by_id(
        find_similar_vectors(df, cell_rows=20), *COLUMNS
    ) == brute_force_components(rows)


def test_cosine_threshold_is_inclusive(spark):
    # 19 / sqrt(19² + 5² + 3² + 2² + 1²) is exactly 0.95.
    rows = [
        (1, [1, 0, 0, 0, 0]),
        (2, [19, 5, 3, 2, 1]),
        (3, [19, -5, -3, -2, -1 - 1e-11]),
    ]
    assert collect_by_id(
        find_similar_vectors(make_vectors_df(spark, rows)), "vec_id", "n_links"
    ) == {1: (1,), 2: (1,), 3: (0,)}


def test_clustered_vectors_are_not_replicated_to_other_cells():
    points = pa.array(
        (
            np.eye(8).repeat(20, axis=0)
            + np.random.default_rng(0).normal(0, 0.03, (160, 8))
        ).tolist()
    )
    home_cells, replica_cells = VoronoiCells.around(points, radius=0.32).place(points)
    assert len(home_cells.unique()) == 8 and len(replica_cells.flatten()) == 0


def test_report_matches_brute_force(spark):
    rows = {
        row["vec_id"]: row["embedding"]
        for row in support.read_stored_rows("embeddings")
    }
    assert collect_by_id(
        queries.similar_embeddings(spark, get_data_dir("sf0.001")), *COLUMNS
    ) == brute_force_components(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(make_vectors_df(spark, [])).collect() == []
