"""Linear trend estimation for repeated-measures data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.names import RECORD
from formloom.operators.joins import join_by_key
from formloom.sources.scratch import materialize, scratch_path


def fit_trends(
    observations_df: DataFrame, groups_df: DataFrame, x: str, y: str
) -> DataFrame:
    """Fit an ordinary least squares regression of `y` on `x` for each group of records.

    `groups_df` has one row per `record_id`, and its other columns form the grouping key. Returns
    `n_records`, `n_observations`, `intercept`, `slope`, and a `slope_std_error` clustered by record
    (sandwich estimator, no small-sample correction). The estimates are null with fewer than two
    distinct values of `x`, and the standard error is also null for a group with only one record.
    """
    group_cols = [name for name in groups_df.columns if name != RECORD]
    x, y = F.col(x).cast("double"), F.col(y)
    terms = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    sums_df = observations_df.groupBy(RECORD).agg(
        *(F.sum(term).alias(name) for name, term in terms.items()),
        F.min(x).alias("first"),
        F.max(x).alias("last"),
    )
    sums_df = materialize(
        sums_df.join(groups_df, RECORD), scratch_path(groups_df.sparkSession, "trends")
    )
    fits_df = sums_df.groupBy(group_cols).agg(
        F.expr("sum(x) / sum(n) AS mean_x"),
        F.expr("sum(y) / sum(n) AS mean_y"),
        F.expr("if(min(first) < max(last), sum(xx) - mean_x * sum(x), NULL) AS spread"),
        F.expr("(sum(xy) - mean_x * sum(y)) / spread AS slope"),
    )
    # Per-record score: the sum of (x - mean_x) * residual.
    score_sql = (
        "xy - mean_x * y - mean_y * (x - n * mean_x)"
        " - slope * (xx - 2 * mean_x * x + n * mean_x * mean_x)"
    )
    std_error_sql = f"sqrt(sum(pow({score_sql}, 2))) / max(spread)"
    return (
        join_by_key(sums_df, fits_df, group_cols)
        .groupBy(group_cols)
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("sum(n) AS n_observations"),
            F.expr("max(mean_y - slope * mean_x) AS intercept"),
            F.expr("max(slope) AS slope"),
            F.expr(f"if(count(*) > 1, {std_error_sql}, NULL) AS slope_std_error"),
        )
    )
