"""Executor-side imputation functions that operate on Arrow record batches.

Moments are summed per imputation over several row sets: `WHOLE` (complete rows), `GAPPED`
(incomplete rows), and, keyed by each variable's index, the rows where that variable is missing.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from formloom.models import conditionals

COPY = "imputation_no"
SEED = "_seed"
WEIGHT = "_weight"
WHOLE, GAPPED = -2, -1
MOMENTS_SCHEMA = "copy bigint, row_set bigint, moments binary"

Batches = Iterable[pa.RecordBatch]
# Variable name -> number of categorical levels, or 0 for a numeric variable.
Levels = Mapping[str, int]
# Imputation number -> variable index -> conditional model.
Models = Mapping[int, dict[int, conditionals.ConditionalModel]]
# (imputation number, row set) -> moment matrix.
MomentSums = dict[tuple[int, int], np.ndarray]


def impute_batches(
    batches: Batches, levels: Levels, models: Models
) -> Iterator[pa.RecordBatch]:
    """Yield each batch with its missing values imputed."""
    for batch in batches:
        named_values = zip(levels, _impute_batch(batch, levels, models).T, strict=True)
        imputed = {
            name: pa.array(values, mask=np.isnan(values))
            for name, values in named_values
        }
        columns = [imputed.get(name, batch[name]) for name in batch.schema.names]
        yield pa.record_batch(columns, schema=batch.schema)


def compute_partial_moments(
    batches: Batches, levels: Levels, models: Models
) -> Iterator[pa.RecordBatch]:
    """Impute the rows with `models` and return their moment sums as `MOMENTS_SCHEMA` batches."""
    sums, level_counts = {}, list(levels.values())
    for batch in batches:
        values = _impute_batch(batch, levels, models)
        missing = np.isnan(_batch_to_matrix(batch, levels))
        imputation_ids = batch[COPY].to_numpy()
        weights = batch[WEIGHT].to_numpy()
        has_missing = missing.any(axis=1)
        for row_set, set_mask in (
            (WHOLE, ~has_missing),
            (GAPPED, has_missing),
            *enumerate(missing.T),
        ):
            for imputation_id in np.unique(imputation_ids[set_mask]).tolist():
                mask = set_mask & (imputation_ids == imputation_id)
                moments = conditionals.moments(
                    values[mask], level_counts, weights[mask]
                )
                sums[imputation_id, row_set] = (
                    sums.get((imputation_id, row_set), 0) + moments
                )
    return _sums_to_batches(sums)


def merge_moments(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge the output of `compute_partial_moments` from multiple tasks."""
    return _sums_to_batches(read_moment_sums(batches))


def read_moment_sums(batches: Batches) -> MomentSums:
    """Deserialize `MOMENTS_SCHEMA` rows and sum their matrices by imputation and row set."""
    sums = {}
    for batch in batches:
        for row in batch.to_pylist():
            key = (row["copy"], row["row_set"])
            flat_moments = np.frombuffer(row["moments"])
            sums[key] = sums.get(key, 0) + flat_moments.reshape(
                math.isqrt(flat_moments.size), -1
            )
    return sums


def _sums_to_batches(sums: MomentSums) -> Iterator[pa.RecordBatch]:
    for (imputation_id, row_set), moments in sums.items():
        yield pa.record_batch(
            {"copy": [imputation_id], "row_set": [row_set], "moments": [bytes(moments)]}
        )


def _batch_to_matrix(batch: pa.RecordBatch, levels: Levels) -> np.ndarray:
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in levels]
    )


def _impute_batch(batch: pa.RecordBatch, levels: Levels, models: Models) -> np.ndarray:
    values = _batch_to_matrix(batch, levels)
    level_counts = list(levels.values())
    imputation_ids = batch[COPY].to_numpy()
    seeds = batch[SEED].to_numpy()
    for imputation_id, variable_models in models.items():
        mask = imputation_ids == imputation_id
        values[mask] = conditionals.impute(
            values[mask], seeds[mask], level_counts, variable_models
        )
    return values
