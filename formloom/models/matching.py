"""Optimal 1:1 case-control matching on age, without replacement.

People with the same stratum, case status and age form a cell and are interchangeable. The matching
is therefore solved on cell counts, which are few regardless of study size, and people are then
assigned to the resulting pairs by rank.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formloom.names import RECORD
from formloom.operators.joins import join_by_key
from formloom.shipping import ship_library
from formloom.sources.scratch import materialize, scratch_path

_N_RANK_BUCKETS = 1024


def match_by_age(
    people_df: DataFrame, strata: Sequence[str], max_gap: int
) -> DataFrame:
    """Match cases to controls by age and add a `partner_id` column.

    The input must have non-null `record_id`, `is_case` and integer `age` columns. Partners match
    exactly on `strata` and are at most `max_gap` years apart. Within each stratum, the matching
    maximizes `n_pairs` and then minimizes `total_age_gap`. Ties are broken by a hash of the record
    ID, so the result is deterministic.
    """
    spark = people_df.sparkSession
    cell_key = [*strata, "is_case", "age"]
    ship_library(spark)
    scratch_dir = scratch_path(spark, "matching")
    people_df = materialize(people_df, f"{scratch_dir}/people")
    counts_df = people_df.groupBy(cell_key).count()
    schema = f"{counts_df.schema.toDDL()}, ages array<int>, shares array<long>"
    plan = counts_df.repartition(
        spark.sparkContext.defaultParallelism, *strata
    ).groupBy(*strata)
    plan = plan.applyInArrow(
        lambda stratum: _plan_stratum(stratum, max_gap),
        f"{schema}, n_pairs long, total_age_gap long",
    )
    assigned_df = join_by_key(
        _add_rank(people_df, cell_key),
        materialize(plan, f"{scratch_dir}/plan"),
        cell_key,
        "inner",
    )

    # `shares` holds the starting rank for each partner age, followed by the end of the last range.
    assigned_df = assigned_df.withColumn(
        "share", F.expr("size(filter(shares, first -> first <= rank)) - 1")
    )
    partner_age = F.get("ages", "share")
    pair_ages = F.when(F.col("is_case"), F.array("age", partner_age)).otherwise(
        F.array(partner_age, "age")
    )
    pair_window = Window.partitionBy(
        *strata, pair_ages, F.col("rank") - F.get("shares", "share")
    )
    partner_id = F.get(
        F.array_remove(F.collect_list(RECORD).over(pair_window), F.col(RECORD)), 0
    )
    return assigned_df.select(
        *people_df.columns, partner_id.alias("partner_id"), "n_pairs", "total_age_gap"
    )


def _add_rank(people_df: DataFrame, cell_key: list[str]) -> DataFrame:
    """Add a 0-based `rank` within each cell, using hash buckets so no task sorts an entire cell."""
    record_hash = F.xxhash64(RECORD)
    bucket_key = [*cell_key, "stretch"]
    people_df = people_df.withColumn(
        "stretch", F.pmod(record_hash, F.lit(_N_RANK_BUCKETS))
    )
    offset = F.sum("count").over(
        Window.partitionBy(cell_key).orderBy("stretch")
    ) - F.col("count")
    offsets_df = (
        people_df.groupBy(bucket_key)
        .count()
        .select(*bucket_key, offset.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(bucket_key).orderBy(record_hash, RECORD)
    )
    return join_by_key(people_df, offsets_df, bucket_key).withColumn(
        "rank", F.col("before") + local_rank - 1
    )


def _plan_stratum(counts: pa.Table, max_gap: int) -> pa.Table:
    counts = counts.sort_by([("is_case", "descending"), ("age", "ascending")])
    is_case, ages, sizes = (
        counts[name].to_numpy() for name in ("is_case", "age", "count")
    )
    age_gaps = np.abs(ages[is_case, None] - ages[~is_case])
    pairs = min_cost_matching(
        sizes[is_case], sizes[~is_case], np.where(age_gaps <= max_gap, age_gaps, np.inf)
    )
    allocations = [
        *((ages[~is_case], row) for row in pairs),
        *((ages[is_case], row) for row in pairs.T),
    ]
    plan_columns = {
        "ages": pa.array(
            [partner_ages[row > 0] for partner_ages, row in allocations],
            pa.list_(pa.int32()),
        ),
        "shares": [np.append(0, row[row > 0].cumsum()) for _, row in allocations],
        "n_pairs": np.full(len(counts), pairs.sum()),
        "total_age_gap": np.full(len(counts), (pairs * age_gaps).sum()),
    }
    return pa.table(dict(zip(counts.column_names, counts.columns)) | plan_columns)


def min_cost_matching(
    case_counts: np.ndarray, control_counts: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the number of pairs for each (case age, control age), solved as a min-cost max-flow.

    Equal ages are paired first, at zero cost. Each iteration then augments along the shortest path
    from an unmatched case to an unmatched control. Reverse edges undo pairs at negative cost.
    """
    pairs = np.where(costs == 0, np.minimum(case_counts[:, None], control_counts), 0)
    while pairs.size:
        free_cases = case_counts - pairs.sum(axis=1)
        free_controls = control_counts - pairs.sum(axis=0)
        distances, prev_case, prev_control = _shortest_paths(
            free_cases > 0, costs, pairs > 0
        )
        distances[free_controls == 0] = np.inf
        if np.isinf(distances.min()):
            break
        path_controls = [distances.argmin()]
        path_cases = []
        while path_controls[-1] >= 0:
            path_cases.append(prev_case[path_controls[-1]])
            path_controls.append(prev_control[path_cases[-1]])
        forward_edges = (path_cases, path_controls[:-1])
        reverse_edges = (path_cases[:-1], path_controls[1:-1])
        bottleneck = min(
            free_controls[path_controls[0]],
            free_cases[path_cases[-1]],
            *pairs[reverse_edges],
        )
        pairs[forward_edges] += bottleneck
        pairs[reverse_edges] -= bottleneck
    return pairs


def _shortest_paths(
    is_free: np.ndarray, costs: np.ndarray, is_paired: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Bellman-Ford and return control distances, control predecessors and case predecessors."""
    case_dist = np.where(is_free, 0, np.inf)
    control_dist = np.full(costs.shape[1], np.inf)
    prev_case = np.full(len(control_dist), -1)
    prev_control = np.full(len(case_dist), -1)
    reverse_costs = np.where(is_paired, -costs, np.inf).T

    def relax(
        source_dist: np.ndarray,
        edge_costs: np.ndarray,
        target_dist: np.ndarray,
        prev: np.ndarray,
    ) -> bool:
        path_costs = source_dist[:, None] + edge_costs
        improved = path_costs.min(axis=0) < target_dist
        target_dist[improved], prev[improved] = path_costs[:, improved].min(
            axis=0
        ), path_costs[:, improved].argmin(axis=0)
        return improved.any()

    while relax(case_dist, costs, control_dist, prev_case):
        relax(control_dist, reverse_costs, case_dist, prev_control)
    return control_dist, prev_case, prev_control
