"""Tests for the query plan properties required to run at scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from formloom.operators.joins import join_by_key, split_by_key
from formloom.queries import deliveries, followup, forms, lake
from formloom.sources.scratch import scratch_folder, scratch_root
from tests.support import get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    return spark.range(0, 60_000, 1, 8).select(
        key, F.sha2(F.bin("id"), 256).alias("payload")
    )


@pytest.mark.parametrize("query", [deliveries.read_export_files, lake.select_release])
def test_plan_has_no_python_udfs_or_cross_joins(spark, rough_tables, query):
    plan = get_physical_plan(query(spark, rough_tables))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


def test_form_extraction_uses_column_pruning_and_predicate_pushdown(
    spark, rough_tables, configure
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_physical_plan(forms.extract_treatment_form(spark, rough_tables))
    assert (
        "EqualTo(redcap_event_name,baseline_arm_1)" in plan
        and "GreaterThan(rx_yn,)" in plan
    )
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":string") == 10


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_optimization_applies_with_aggregated_lookup(skewed, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
        }
    )
    joined_df = join_by_key(
        skewed, skewed.groupBy("key").count().where("key < 999"), ["key"], how
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "sieve_words", [1, 1 << 19], ids=["full sieve", "sparse sieve"]
)
def test_split_by_key_avoids_shuffle_joins(
    skewed, tmp_path, configure, monkeypatch, sieve_words
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("formloom.operators.joins._SIEVE_WORDS", sieve_words)
    matched_df, unmatched_df = split_by_key(
        skewed, skewed.where("key < 900").select("key"), str(tmp_path / "k")
    )
    assert (matched_df.count(), unmatched_df.count()) == (20_600, 39_400)
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin",
        get_physical_plan(matched_df) + get_physical_plan(unmatched_df),
    )


def test_lab_results_are_not_broadcast_even_with_small_files(spark, rough_tables):
    latest_df = followup.latest_lab_at_visit(spark, rough_tables)
    assert latest_df.collect() and "Broadcast" not in get_physical_plan(latest_df)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    with scratch_folder(spark, "test") as folder:
        assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))
