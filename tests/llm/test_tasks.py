"""Tests for assigning logical partitions to Spark tasks."""

from __future__ import annotations

import re

import pytest

from formloom.llm import queries, tasks
from formloom.llm.packing import pack_documents
from formloom.llm.repeats import remove_duplicate_spans
from tests.llm.support import make_documents_df, generate_text


def test_task_count_is_capped_at_max_tasks(spark, capsys):
    n_partitions = tasks.num_partitions_for(100 << 40, 4 << 20)
    grouped = tasks.group_by_partition(spark.range(10), "id", n_partitions)
    grouped.applyInArrow(lambda partition: partition, "id long").explain()
    task_counts = re.findall(
        r"hashpartitioning\(id#\d+L, (\d+)\)", capsys.readouterr().out
    )
    assert task_counts == [str(tasks.MAX_TASKS)]


def cut(table):
    return remove_duplicate_spans(table, block_bytes=4000)


def pack(table):
    return pack_documents(
        table, queries.WORD_VOCABULARY, queries.END_ID, 64, shard_bytes=4000
    )


@pytest.mark.parametrize("operator", [cut, pack])
def test_results_are_unchanged_when_partitions_share_a_task(
    spark, monkeypatch, operator
):
    table = make_documents_df(
        spark,
        [
            (n, f"{generate_text(30, n)} {generate_text(20, 100 + n % 3)}")
            for n in range(40)
        ],
    )
    expected = sorted(operator(table).collect())
    monkeypatch.setattr(tasks, "MAX_TASKS", 2)
    assert sorted(operator(table).collect()) == expected
