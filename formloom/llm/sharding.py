"""Partition documents into shards of nearly equal size without splitting groups.

Uses the largest differencing method of Karmarkar and Karp, "The differencing method of set
partitioning" (1982), applied hierarchically to bound the number of items per task.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formloom.llm.tasks import (
    group_by_partition,
    hash_partition_id,
    num_partitions_for,
    materialize,
)
from formloom.operators.joins import join_by_key

ITEMS_PER_SHARD = 100
_ROWS_PER_SORT = 4096


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group: Column,
    items_per_shard: int = ITEMS_PER_SHARD,
) -> DataFrame:
    """Add `shard` and `slot` columns, balancing shard weights without splitting any group.

    `size` is a row's weight, with null treated as zero. Rows with the same `group` value, including
    null, go to the same shard. `slot` numbers a shard's rows from 0 in a pseudorandom order
    determined only by their values. Every row gets its own slot, including duplicates. Existing
    `shard` or `slot` columns are replaced. Empty input gives an empty result.

    All columns are materialized and shuffled, so pass ids and digests rather than texts. A group
    heavier than the average shard gets its own shard. With fewer groups than shards, some shards
    stay empty.
    """
    if n_shards < 1 or items_per_shard < 4:
        raise ValueError("n_shards must be at least 1, and items_per_shard at least 4")
    keyed_df = df.select(
        F.struct("*").alias("row"),
        F.xxhash64(group).alias("item"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("weight"),
    )
    keyed_df = materialize(keyed_df, "sized-rows")
    groups_df = keyed_df.groupBy("item").agg(F.sum("weight").alias("weight"))
    n_rows = keyed_df.count()
    shards_df = _partition_items(
        groups_df, n_rows, n_shards, n_shards * items_per_shard
    )
    assigned_df = _assign_slots(
        join_by_key(keyed_df, shards_df, ["item"], "inner"), n_rows
    )
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return assigned_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), "shard", "slot"
    )


def _partition_items(
    items_df: DataFrame, n_items: int, n_shards: int, items_per_task: int
) -> DataFrame:
    """Assign a `shard` to each item. `n_items` is an upper bound on the item count.

    Each task reduces its items to `n_shards` bundles, which become the items of the next level.
    Task 0 passes its items on unbundled: together they weigh as much as `n_shards` bundles, enough
    to even out the imbalance left by whole bundles.
    """

    def partition_task_items(items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        return items.append_column(
            "shard", [difference(items["weight"].to_numpy(), n_shards)]
        )

    n_tasks = max(1, n_items // items_per_task)
    task_id = hash_partition_id(n_tasks, "item", F.lit(n_tasks))
    items_by_task = group_by_partition(
        items_df.withColumn("task", task_id), "task", n_tasks
    )
    assigned_df = items_by_task.applyInArrow(
        partition_task_items, "item long, weight long, task long, shard int"
    )
    if n_tasks == 1:
        return assigned_df.select("item", "shard")
    bundle_id = F.when(F.col("task") == 0, F.col("item")).otherwise(
        F.xxhash64("task", "shard", F.lit(n_tasks))
    )
    members_df = materialize(
        assigned_df.select("item", "weight", bundle_id.alias("bundle")), "bundles"
    )
    bundles_df = members_df.groupBy(F.col("bundle").alias("item")).agg(
        F.sum("weight").alias("weight")
    )
    n_bundles = n_items // n_tasks + (n_tasks - 1) * n_shards
    shards_df = _partition_items(bundles_df, n_bundles, n_shards, items_per_task).toDF(
        "bundle", "shard"
    )
    return join_by_key(members_df, shards_df, ["bundle"], "inner").select(
        "item", "shard"
    )


def difference(weights: np.ndarray, n_subsets: int) -> np.ndarray:
    """Return the subset index of each weight, using the largest differencing method.

    Each weight starts as its own partial partition. The two partitions with the largest spread
    between heaviest and lightest subset are merged, pairing the heaviest subsets of one with the
    lightest of the other, until one partition remains. A partition stores the sum and root
    (representative item) of each non-empty subset, heaviest first.
    """
    heap = [
        (-int(w), i, weights[i : i + 1], np.array([i])) for i, w in enumerate(weights)
    ]
    heapq.heapify(heap)
    unions = []
    while len(heap) > 1:
        _, tiebreaker, sums, roots = heapq.heappop(heap)
        _, _, other_sums, other_roots = heapq.heappop(heap)
        other_sums = other_sums[::-1]
        other_roots = other_roots[::-1]
        n_overlap = max(0, len(sums) + len(other_sums) - n_subsets)
        overlap = slice(len(sums) - n_overlap, len(sums))
        unions.append((other_roots[:n_overlap].copy(), roots[overlap].copy()))
        sums = np.concatenate([sums, other_sums[n_overlap:]])
        sums[overlap] += other_sums[:n_overlap]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        roots = np.concatenate([roots, other_roots[n_overlap:]])[order]
        spread = sums[0] - (sums[-1] if len(sums) == n_subsets else 0)
        heapq.heappush(heap, (-int(spread), tiebreaker, sums, roots))

    subsets = np.zeros(len(weights), np.int32)
    for *_, roots in heap:
        subsets[roots] = np.arange(len(roots))
    for children, roots in reversed(unions):
        subsets[children] = subsets[roots]
    return subsets


def _assign_slots(df: DataFrame, n_rows: int) -> DataFrame:
    """Number each shard's rows in small hash buckets so that no task has to sort a whole shard."""
    n_buckets = min(num_partitions_for(n_rows, _ROWS_PER_SORT), int(n_rows**0.5) + 1)
    df = df.withColumn("stretch", hash_partition_id(n_buckets, F.to_json("row")))
    key_cols = ["shard", "stretch"]
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch"))
    offsets_df = (
        df.groupBy(key_cols)
        .count()
        .select(*key_cols, (running_count - F.col("count")).alias("first"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(key_cols).orderBy(F.xxhash64(F.to_json("row")))
    )
    return df.join(offsets_df, key_cols).withColumn(
        "slot", F.col("first") + row_number - 1
    )
