"""K-means on binary features. Each iteration updates all restarts in one pass over the patterns."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.models.patterns import PatternBlock, PatternCounts, weighted_sum

_MAX_ITERATIONS = 100


def fit_centers(
    df: DataFrame,
    bitmask_col: str,
    n_features: int,
    k: int,
    *,
    restarts: int = 10,
    seed: int = 0,
) -> np.ndarray:
    """Return the centers of the best k-means restart, sorted by ascending mean feature count.

    Fewer than `k` centers are returned only if there are fewer than `k` distinct patterns.
    """
    counts = PatternCounts(df, bitmask_col, range(n_features))
    if not counts:
        return np.zeros((1, n_features))
    run_centers = _init_kmeans_plus_plus(
        counts, np.zeros((restarts, 0, n_features)), k, seed
    )
    for _ in range(_MAX_ITERATIONS):
        sizes, costs, sums = np.split(
            counts.fold(partial(_compute_cluster_stats, run_centers)), [1, 2], axis=2
        )
        prev_centers = run_centers
        run_centers = np.where(sizes > 0, sums / np.maximum(sizes, 1), run_centers)
        if np.array_equal(prev_centers, run_centers):
            break
    centers = run_centers[np.where(sizes > 0, costs, np.inf).sum(axis=(1, 2)).argmin()]
    return centers[np.argsort(centers.sum(axis=1), kind="stable")]


def nearest_center(bitmask_col: str, centers: np.ndarray) -> Column:
    """Return the 1-based index of the center closest to the features in `bitmask_col`."""
    # For binary x, |x - c|^2 = |c|^2 + x . (1 - 2c).
    distances = F.array(*(weighted_sum(bitmask_col, 1 - 2 * c, c @ c) for c in centers))
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.maximum((centers**2).sum(axis=1) + points @ (1 - 2 * centers.T), 0)


def _init_kmeans_plus_plus(
    counts: PatternCounts, run_centers: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Sample initial centers, weighted by squared distance to the nearest center (k-means++)."""
    for salts in (
        np.random.default_rng(seed).integers(
            0, 1 << 64, (k, len(run_centers)), np.uint64
        )
        | 1
    ):
        samples = counts.fold(
            partial(_weighted_sample, run_centers, salts),
            lambda a, b: np.where(a[:, :1] > b[:, :1], a, b),
        )
        if not samples[:, 0].all():
            break
        run_centers = np.concatenate([run_centers, samples[:, None, 1:]], axis=1)
    return run_centers


def _weighted_sample(
    run_centers: np.ndarray, salts: np.ndarray, block: PatternBlock
) -> np.ndarray:
    """Sample one pattern per run and return its priority and features.

    The pattern with the highest priority (sampling weight / exponential variate) is selected.
    """
    samples = []
    for centers, salt in zip(run_centers, salts, strict=True):
        distance = (
            _squared_distances(block.features, centers).min(axis=1)
            if len(centers)
            else 1
        )
        uniform = ((block.hashes.view(np.uint64) * salt >> 12) + 0.5) / 2**52
        priorities = block.weights * distance / -np.log(uniform)
        samples.append([priorities.max(), *block.features[priorities.argmax()]])
    return np.array(samples)


def _compute_cluster_stats(run_centers: np.ndarray, block: PatternBlock) -> np.ndarray:
    """Compute the weighted size, sum of squared distances and feature sums per run and cluster."""
    stats = []
    for centers in run_centers:
        distances = _squared_distances(block.features, centers)
        assignment_weights = (
            distances.argmin(axis=1) == np.arange(len(centers))[:, None]
        ) * block.weights
        terms = np.column_stack(
            [np.ones(len(distances)), distances.min(axis=1), block.features]
        )
        stats.append(assignment_weights @ terms)
    return np.array(stats)
