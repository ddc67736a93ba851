"""Split large groups into bounded tiles for pairwise comparison, and find connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.llm.tasks import group_by_partition, hash_partition_id, num_partitions_for
from formloom.operators.linkage import connected_components

EDGES_PER_TASK = 1 << 20


def replicate_to_tiles(
    members: DataFrame, id_column: str, rows_per_partition: int
) -> DataFrame:
    """Replicate group members into tiles of at most two partitions of about `rows_per_partition`.

    Each row needs an `is_host` flag and its group's `n_hosts` and `n_guests` counts. Hosts are
    paired with all other rows; guests (non-hosts) are never paired with each other. Each pair
    containing a host belongs to exactly one tile (`low`, `high`): both rows come from the same
    `part` if `low` equals `high`, and otherwise one comes from each.
    """
    n_host_partitions = F.ceil(F.col("n_hosts") / rows_per_partition)
    n_guest_partitions = F.ceil(F.col("n_guests") / rows_per_partition)
    partition_id = F.when(
        F.col("is_host"), hash_partition_id(n_host_partitions, id_column)
    ).otherwise(n_host_partitions + hash_partition_id(n_guest_partitions, id_column))
    n_replicas = n_host_partitions + F.when(
        F.col("is_host"), n_guest_partitions
    ).otherwise(0)
    return (
        members.filter("n_hosts > 0")
        .select(
            "*",
            partition_id.alias("part"),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias("met"),
        )
        .withColumns({"low": F.least("part", "met"), "high": F.greatest("part", "met")})
        .drop("met", "is_host", "n_hosts", "n_guests")
    )


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union edges into `roots` in place, mapping each node to its component's smallest node."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` should already be materialized. Each task first contracts a bounded subset of the edges
    to star graphs, which avoids most passes over the edges.
    """
    n_tasks = num_partitions_for(edges.count(), edges_per_task)
    bucketed_edges = edges.toDF("one", "other").withColumn(
        "task", hash_partition_id(n_tasks, "one", "other")
    )
    stars = group_by_partition(bucketed_edges, "task", n_tasks).applyInArrow(
        _contract_to_stars, "node long, root long"
    )
    return connected_components(stars)


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["one"].to_numpy(), edges["other"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_edges(roots, *node_indices.reshape(endpoints.shape))
    return pa.table({"node": nodes, "root": nodes[roots]})
