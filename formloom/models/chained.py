"""Multiple imputation by chained equations (MICE), with all imputations computed together.

Each imputation uses its own Bayesian bootstrap of the participants, so the imputations reflect both
sampling noise and model uncertainty. Each pass imputes the rows with the current models and sums
their moments to fit the next models. Tasks output only those sums, and no pass rewrites the data.
All random draws are derived from a hash of the row key, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import as_column, quote_identifier
from formloom.models import batches, conditionals
from formloom.models.batches import (
    COPY,
    GAPPED,
    SEED,
    WEIGHT,
    WHOLE,
    Levels,
    Models,
    MomentSums,
)
from formloom.names import RECORD
from formloom.shipping import ship_library
from formloom.sources.scratch import materialize

# Each task emits a full set of matrices, so cap the task count and let partitions grow instead.
_MAX_SUMMING_TASKS = 20_000


def impute_table(
    table: DataFrame,
    levels: Levels,
    key: Sequence[str],
    path: str,
    *,
    passes: int,
    seed: int,
) -> DataFrame:
    """Impute the nulls in a table with one row per `key` and `imputation_no`.

    Args:
        levels: Maps each double column to impute to its number of levels, or 0 if it is numeric.
        path: Where the table is materialized. The result reads from this path.
        passes: Number of times the models are fitted. The first fit ignores the other variables.
    """
    if not levels:
        return materialize(table, path)
    ship_library(table.sparkSession)
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), COPY, RECORD), 12) + 0.5
    ) / 2**52
    helper_columns = {
        WEIGHT: -F.log(uniform),
        SEED: F.xxhash64(*key, COPY, F.lit(seed)),
        "_has_gaps": F.expr(
            " OR ".join(f"{quote_identifier(name)} IS NULL" for name in levels)
        ),
    }
    # Rows are small but expensive to process, so rebalance them and split even a small table.
    staged_df = materialize(
        table.withColumns(helper_columns).hint("rebalance"), path, min_task_bytes=1
    )
    complete_df = staged_df.filter("NOT _has_gaps")
    incomplete_df = staged_df.filter("_has_gaps")

    sums = _sum_moments(staged_df, levels, {})
    models = _fit_conditionals(sums, levels, marginal=True)
    for _ in range(passes - 1):
        # The sums for complete rows never change, so only incomplete rows are rescanned.
        sums |= _sum_moments(incomplete_df, levels, models)
        models = _fit_conditionals(sums, levels, marginal=False)
    imputed_df = incomplete_df.mapInArrow(
        partial(batches.impute_batches, levels=levels, models=models),
        incomplete_df.schema,
    )
    return complete_df.union(imputed_df).drop(*helper_columns)


def _fit_conditionals(sums: MomentSums, levels: Levels, *, marginal: bool) -> Models:
    """Fit a model per imputation for each variable that has both missing and observed values."""
    models = {imputation_id: {} for imputation_id, _ in sums}
    for imputation_id, var_idx in sorted(key for key in sums if key[1] >= 0):
        total = sums.get((imputation_id, WHOLE), 0) + sums[imputation_id, GAPPED]
        observed = total - sums[imputation_id, var_idx]
        if observed[0, 0] > 1e-9 * total[0, 0]:
            models[imputation_id][var_idx] = conditionals.fit(
                observed, list(levels.values()), var_idx, marginal=marginal
            )
    return models


def _sum_moments(df: DataFrame, levels: Levels, models: Models) -> MomentSums:
    """Impute the rows with `models` and sum their moments.

    Partial sums are merged on the executors, so only one matrix per imputation and row set is
    collected to the driver.
    """
    moments_df = (
        df.select(*map(as_column, levels), COPY, SEED, WEIGHT)
        .coalesce(_MAX_SUMMING_TASKS)
        .mapInArrow(
            partial(batches.compute_partial_moments, levels=levels, models=models),
            batches.MOMENTS_SCHEMA,
        )
        .repartition("copy", "row_set")
        .mapInArrow(batches.merge_moments, batches.MOMENTS_SCHEMA)
    )
    return batches.read_moment_sums(moments_df.toArrow().to_batches())
