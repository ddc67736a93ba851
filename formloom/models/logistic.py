"""Ridge logistic regression on binary features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import WORD_BITS
from formloom.models.patterns import PatternBlock, PatternCounts, weighted_sum

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. Its terms are the intercept followed by the features, in bit order.

    Attributes:
        coefficients: The coefficient of each term, on the log-odds scale.
        support: The number of observations in which each term is 1.
    """

    coefficients: tuple[float, ...]
    support: tuple[int, ...]

    def probability(self, bitmask_col: str) -> Column:
        """Return the predicted probability of the outcome for the features in `bitmask_col`."""
        return 1 / (
            1
            + F.exp(
                -weighted_sum(bitmask_col, self.coefficients[1:], self.coefficients[0])
            )
        )


def fit_logistic(
    df: DataFrame,
    bitmask_col: str,
    n_features: int,
    label_col: str,
    *,
    ridge: float = 1.0,
) -> LogisticModel | None:
    """Fit by minimizing the total log loss plus `ridge` / 2 times the sum of squared coefficients.

    The intercept is not penalized. Rows with a null label are dropped. Returns None unless both
    classes (0 and 1) are present, because the intercept would otherwise be infinite.
    """
    # Pack the label and the intercept's constant 1 into a separate word, ahead of the features.
    prefix_word = (F.col(label_col) == 1).cast("bigint") + 2
    bit_positions = [0, 1, *range(WORD_BITS, WORD_BITS + n_features)]
    labeled_df = df.dropna(subset=[bitmask_col, label_col])
    counts = PatternCounts(
        labeled_df, F.array_prepend(bitmask_col, prefix_word), bit_positions
    )
    if not counts:
        return None
    totals = counts.fold(lambda block: block.weights @ block.features.astype(int))
    n_positives, *support = totals.tolist()
    if n_positives in (0, support[0]):
        return None
    penalty = np.append(0.0, np.full(n_features, ridge))
    return LogisticModel(tuple(_solve_newton(counts, penalty).tolist()), tuple(support))


def _solve_newton(counts: PatternCounts, penalty: np.ndarray) -> np.ndarray:
    beta = np.zeros(len(penalty))
    step = np.zeros(len(penalty))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = beta - step
        sums = counts.fold(partial(_loss_and_derivatives, candidate))
        loss = sums[0] + penalty @ candidate**2 / 2
        if loss > best_loss * (1 + _TOLERANCE):
            # Backtrack: far from the optimum, a full Newton step can overshoot.
            step /= 2
            continue
        beta, best_loss = candidate, loss
        gradient, *hessian = sums[1:].reshape(-1, len(beta))
        step = np.linalg.lstsq(hessian + np.diag(penalty), gradient + penalty * beta)[0]
        if np.abs(step).max() < _TOLERANCE:
            break
    return beta - step


def _loss_and_derivatives(beta: np.ndarray, block: PatternBlock) -> np.ndarray:
    labels = block.features[:, 0]
    design = block.features[:, 1:]
    weights = block.weights
    logits = design @ beta
    probs = np.exp(-np.logaddexp(0, -logits))
    loss = weights @ (np.logaddexp(0, logits) - labels * logits)
    gradient = design.T @ (weights * (probs - labels))
    hessian = (design.T * (weights * probs * (1 - probs))) @ design
    return np.concatenate([[loss], gradient, hessian.ravel()])
