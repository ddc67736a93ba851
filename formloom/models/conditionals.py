"""NumPy routines for imputation that operate on a single batch of rows or moment matrix.

A batch has one column per variable, holding a numeric value, a category index, or NaN if missing.
`levels` gives each variable's number of categorical levels, or 0 for a numeric variable.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

_SWEEPS = 10


class ConditionalModel(NamedTuple):
    """A regression of one variable on the others, predicting a value or category probabilities."""

    slopes: np.ndarray
    offset: np.ndarray
    spread: np.ndarray
    mean: np.ndarray


def _design_slices(levels: Sequence[int]) -> list[slice]:
    return [
        slice(*bounds) for bounds in pairwise(np.cumsum([1, *(n or 1 for n in levels)]))
    ]


def _encode(values: np.ndarray, n_levels: int) -> np.ndarray:
    if n_levels:
        return (np.arange(n_levels)[:, None] == values).T
    return np.nan_to_num(values)[:, None]


def _design_matrix(batch: np.ndarray, levels: Sequence[int]) -> np.ndarray:
    """Build a design matrix with an intercept and one-hot categoricals. Missing values become 0."""
    slices = _design_slices(levels)
    design = np.ones((len(batch), slices[-1].stop), order="F")
    for values, n_levels, var_slice in zip(batch.T, levels, slices, strict=True):
        design[:, var_slice] = _encode(values, n_levels)
    return design


def moments(
    batch: np.ndarray, levels: Sequence[int], weights: np.ndarray
) -> np.ndarray:
    """Return the weighted Gram matrix X'WX of the design matrix."""
    scaled = _design_matrix(batch, levels) * np.sqrt(weights)[:, None]
    return scaled.T @ scaled


def fit(
    sums: np.ndarray, levels: Sequence[int], var_idx: int, *, marginal: bool
) -> ConditionalModel:
    """Regress variable `var_idx` on the others, using the `moments` of rows where it is observed.

    A `marginal` model is intercept-only, which is all the data supports before it has been imputed.
    """
    n_rows = sums[0, 0]
    target = _design_slices(levels)[var_idx]
    mean = sums[0] / n_rows
    covariance = sums / n_rows - np.outer(mean, mean)
    # One-hot columns sum to 1, so some regularization is always needed; small samples need more.
    ridge = np.diag(covariance) * (1e-4 + len(mean) / n_rows) + 1e-8 * (1 + mean**2)
    is_predictor = np.full(len(mean), not marginal)
    is_predictor[target] = False
    slopes = np.zeros_like(covariance[:, target])
    predictor_cov = (covariance + np.diag(ridge))[np.ix_(is_predictor, is_predictor)]
    slopes[is_predictor] = np.linalg.solve(
        predictor_cov, covariance[is_predictor, target]
    )
    residual_var = np.diag(covariance[target, target] - covariance[target] @ slopes)
    return ConditionalModel(
        slopes,
        mean[target] - mean @ slopes,
        np.sqrt(residual_var.clip(0)),
        mean[target],
    )


def impute(
    batch: np.ndarray,
    seeds: np.ndarray,
    levels: Sequence[int],
    models: dict[int, ConditionalModel],
) -> np.ndarray:
    """Impute the variables in `models` by sampling each in turn over several Gibbs sweeps.

    A row with a single missing value needs only the first sweep, since its predictors are fixed.
    """
    batch, slices, missing = batch.copy(), _design_slices(levels), np.isnan(batch)
    design = np.ascontiguousarray(_design_matrix(batch, levels))
    has_multiple_missing = missing[:, list(models)].sum(axis=1) > 1
    for var_idx, model in models.items():
        design[missing[:, var_idx], slices[var_idx]] = model.mean
    for sweep, (var_idx, model) in product(range(_SWEEPS), models.items()):
        row_idx = np.flatnonzero(
            missing[:, var_idx] & (has_multiple_missing | (sweep == 0))
        )
        draw_idx = 2 * (sweep * len(levels) + var_idx)
        predicted = design[row_idx] @ model.slopes + model.offset
        uniform = _uniform(seeds[row_idx], draw_idx)
        if levels[var_idx]:
            cum_weights = predicted.clip(0).cumsum(axis=1)
            batch[row_idx, var_idx] = (
                cum_weights < uniform[:, None] * cum_weights[:, -1:]
            ).sum(axis=1)
        else:
            angle = 2 * np.pi * _uniform(seeds[row_idx], draw_idx + 1)
            noise = np.sqrt(-2 * np.log(uniform)) * np.cos(angle)
            batch[row_idx, var_idx] = predicted[:, 0] + model.spread * noise
        design[row_idx, slices[var_idx]] = _encode(
            batch[row_idx, var_idx], levels[var_idx]
        )
    return batch


def _uniform(seeds: np.ndarray, draw_idx: int) -> np.ndarray:
    """Draw SplitMix64 uniforms, with one stream per row so results don't depend on partitioning."""
    state = seeds.view(np.uint64) + np.uint64(
        (draw_idx + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return (((state ^ (state >> 31)) >> 12) + 0.5) / 2**52
