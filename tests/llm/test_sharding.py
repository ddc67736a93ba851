"""Tests for the largest differencing method (Karmarkar-Karp) and shard assignment."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formloom.llm import queries
from formloom.llm.sharding import assign_shards, difference
from tests.llm import support
from tests.support import get_data_dir


def reference_differencing(weights: list[int], n_subsets: int) -> list[int]:
    partitions = [
        (index, [w] + [0] * (n_subsets - 1)) for index, w in enumerate(weights)
    ]
    while len(partitions) > 1:
        (index, first), (_, second), *rest = sorted(
            partitions, key=lambda p: (p[1][-1] - p[1][0], p[0])
        )
        partitions = [
            (index, sorted(map(sum, zip(first, second[::-1])), reverse=True)),
            *rest,
        ]
    return sorted(partitions[0][1])


def run_assign_shards(spark, rows: list[tuple], n_shards: int, **options):
    columns = {
        "name": pa.array([name for name, _ in rows], pa.string()),
        "size": pa.array([size for _, size in rows], pa.int64()),
    }
    df = support.with_clashing_columns(spark, columns)
    return assign_shards(
        df, n_shards, F.col("size"), F.col("name"), **options
    ).toPandas()


def assert_contiguous_slots(assignments) -> None:
    for _, slots in assignments.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_differencing_beats_greedy_on_textbook_example():
    weights = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(difference(weights, 2), weights)) == [14, 16]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=40), st.integers(1, 7))
def test_differencing_matches_reference_implementation(weights, n_subsets):
    sums = np.bincount(difference(np.array(weights), n_subsets), weights, n_subsets)
    assert sorted(sums) == reference_differencing(weights, n_subsets)


def test_multilevel_assignment_balances_skewed_groups(spark):
    rng = random.Random(1)
    rows = [(f"group {n}", int(rng.lognormvariate(6, 1))) for n in range(8000)]
    rows += [("copies", 250)] * 4000 + [(None, 70), (None, None), ("", 0)]
    assignments = run_assign_shards(spark, rows, 5, items_per_shard=20)
    assert len(assignments) == len(rows)
    assert set(assignments.columns) == {*support.CLASHING_COLUMNS, "name", "size"}
    assert assignments.groupby("name", dropna=False)["shard"].nunique().max() == 1
    loads = assignments.groupby("shard")["size"].sum()
    assert list(loads.index) == [0, 1, 2, 3, 4] and loads.max() < 1.001 * loads.min()
    assert_contiguous_slots(assignments)


def test_oversized_group_gets_its_own_shard(spark):
    assignments = run_assign_shards(spark, [("huge", 10**12), ("a", 5), ("b", 5)], 4)
    assert assignments["shard"].nunique() == 3


def test_empty_input_returns_no_rows(spark):
    assert run_assign_shards(spark, [], 3).empty


def test_report_computes_sizes_for_edge_case_texts(spark, tmp_path):
    texts = dict(enumerate([*support.EDGE_CASE_TEXTS * 2, "é" * 500_000]))
    support.make_documents_df(spark, texts.items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = queries.balanced_shards(spark, str(tmp_path))
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert support.collect_by_id(
        report_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == {
        doc_id: (len(data) + 16, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded.items()
    }


def test_report_balances_shards_and_colocates_duplicates(spark):
    assignments = queries.balanced_shards(spark, get_data_dir("sf0.1")).toPandas()
    loads = assignments.groupby("shard")["size"].sum()
    assert len(loads) == 40 and loads.max() < 1.001 * loads.min()
    assert assignments.groupby(["size", "text_crc32"])["shard"].nunique().max() == 1
    assert_contiguous_slots(assignments)
