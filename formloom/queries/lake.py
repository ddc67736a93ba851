"""Queries over releases, snapshots and load requests across all data lake workspaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formloom.operators import lake
from formloom.queries.study import Study


def select_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each valid load request to a release folder, flagging month mismatches."""
    study = Study(spark, data_dir)
    return lake.choose_releases(study.table("load_requests"), study.table("lake_files"))


def catalog_release_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the three files of each release, flagging incomplete or ambiguous releases."""
    return lake.catalog_releases(Study(spark, data_dir).table("lake_files"))


def select_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a stored snapshot, by date or latest, in any storage layout."""
    study = Study(spark, data_dir)
    return lake.choose_snapshots(
        study.table("load_requests"), study.table("lake_files")
    )


def list_snapshot_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each snapshot's forms and tables, their sizes, and whether the snapshot is complete."""
    return lake.snapshot_datasets(Study(spark, data_dir).table("lake_files"))


def plan_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine each request's action (load a snapshot, build one or fail) and source folder."""
    study = Study(spark, data_dir)
    return lake.plan_requests(study.table("load_requests"), study.table("lake_files"))
