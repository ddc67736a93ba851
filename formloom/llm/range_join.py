"""Cluster near-duplicate embeddings with an exact range join in metric space.

For unit vectors, a cosine similarity of at least t means a distance of at most r = sqrt(2 - 2t).
Each vector is assigned to the Voronoi cell of its nearest pivot (its home cell). The segment
between two matching vectors in different cells crosses the hyperplane that bisects their pivots,
so by the triangle inequality one of the two is within r / 2 of that hyperplane. That vector is
replicated to the other's cell, and every cell is joined independently. A cell's own vectors are
called hosts, and the replicas it receives are called guests.

The speedup depends on the data. Clustered vectors are replicated to few cells. Vectors spread
uniformly over many dimensions are replicated to a large fraction of them, and the cost is then
nearly quadratic in the row count, as it is for any exact method.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from formloom.llm.groups import components, replicate_to_tiles, union_edges
from formloom.llm.tasks import map_batches, num_partitions_for, materialize
from formloom.operators.joins import join_by_key
from formloom.sources.scratch import scratch_folder

CELL_ROWS = 2048
MAX_PIVOTS = 4096
_ROWS_PER_BATCH = 256
_ROUNDING_TOLERANCE = 1e-6


def find_similar_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose float64 cosine similarity is at least `min_cosine`.

    Returns one row per vector: `vec_id`, `n_links`, `component_id` (the minimum id in its connected
    component) and `kept` (whether it has that id). Identical vectors are deduplicated before
    comparison, and oversized cells are split into tiles of a few times `cell_rows` rows.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match, and
    neither do vectors of different dimensions. Rows with a null id are dropped, and for duplicate
    ids the maximum vector is used. Other columns are ignored. Empty input gives an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    spark = vectors.sparkSession
    deduped_df = (
        vectors.filter("vec_id IS NOT NULL")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )
    with scratch_folder(spark, "range-join") as folder:
        valid_df = deduped_df.filter(
            "array_size(array_compact(embedding)) = array_size(embedding)"
            " AND array_min(embedding) > double('-inf') AND array_max(embedding) < double('inf')"
            " AND (array_min(embedding) < 0 OR array_max(embedding) > 0)"
        )
        distinct_df = valid_df.groupBy("embedding").agg(
            F.min("vec_id").alias("first"), F.count("*").alias("n_copies")
        )
        distinct_df = materialize(distinct_df, "distinct", folder)
        matches_df = materialize(
            _join_cells(distinct_df, min_cosine, cell_rows, folder), "found", folder
        )

        degrees_df = matches_df.groupBy("first").agg(F.sum("n_links").alias("n_links"))
        roots_df = components(matches_df.select("first", "root")).toDF("first", "root")
        clusters_df = distinct_df.join(degrees_df, "first", "left").join(
            roots_df, "first", "left"
        )
        result_df = join_by_key(deduped_df, clusters_df, ["embedding"]).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(n_copies, 1) - 1 AS n_links",
            "coalesce(root, first, vec_id) AS component_id",
        )
        return materialize(result_df, "similar-vectors").withColumn(
            "kept", F.expr("vec_id = component_id")
        )


def _join_cells(
    distinct_df: DataFrame, min_cosine: float, cell_rows: int, folder: str
) -> DataFrame:
    """Return the tile-local `n_links` and component `root` of each matched vector (`first`)."""
    n_pivots = min(num_partitions_for(distinct_df.count(), cell_rows), MAX_PIVOTS)
    sample = (
        distinct_df.orderBy(F.xxhash64("first")).limit(n_pivots).toArrow()["embedding"]
    )
    cells = VoronoiCells.around(
        sample, radius=np.sqrt(2 - 2 * min_cosine) + _ROUNDING_TOLERANCE
    )
    broadcast_cells = distinct_df.sparkSession.sparkContext.broadcast(cells)

    def assign_cells(batch: pa.RecordBatch):
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(offset, _ROWS_PER_BATCH)
            home_cells, replica_cells = broadcast_cells.value.place(chunk["embedding"])
            yield chunk.append_column("home", home_cells).append_column(
                "visits", replica_cells
            )

    # Materialize so that a task retry cannot break a near tie between two pivots differently.
    schema = f"{distinct_df.schema.toDDL()}, home long, visits array<long>"
    assigned_df = materialize(
        map_batches(distinct_df, assign_cells, schema), "placed", folder
    )
    members_df = assigned_df.selectExpr(
        "*",
        "array_size(embedding) AS width",
        "explode(array_append(visits, home)) AS cell",
    ).withColumns(
        {
            "is_host": F.expr("cell = home"),
            "visits": F.expr("if(cell = home, visits, NULL)"),
        }
    )
    sizes_df = members_df.groupBy("width", "cell").agg(
        F.count_if("is_host").alias("n_hosts"),
        F.count_if(~F.col("is_host")).alias("n_guests"),
    )
    members_df = join_by_key(
        members_df, materialize(sizes_df, "sizes", folder), ["width", "cell"], "inner"
    )
    tiles = replicate_to_tiles(members_df, "first", 2 * cell_rows).groupBy(
        "width", "cell", "low", "high"
    )
    return tiles.applyInArrow(
        lambda tile: _join_tile(tile, min_cosine), "first long, n_links long, root long"
    )


@dataclass(frozen=True)
class VoronoiCells:
    """Cell pivots and, per pivot pair, the maximum dot product gap that requires replication."""

    pivots: np.ndarray
    margins: np.ndarray

    @classmethod
    def around(cls, sample: pa.ChunkedArray, radius: float) -> VoronoiCells:
        """Build cells from a sample. Skip pivots near an earlier one to keep clusters whole."""
        if not len(sample):
            return cls(np.ones((1, 1)), np.zeros((1, 1)))
        pivots = _normalize_vectors(sample, int(np.median(flatten_lists(sample)[1])))
        sq_norms = (pivots**2).sum(axis=1)
        distance_rows, selected = [], []
        for i, pivot in enumerate(pivots):
            distances = np.sqrt(
                np.maximum(0, sq_norms + sq_norms[i] - 2 * pivots @ pivot)
            )
            if (distances[selected] > 2 * radius).all():
                selected.append(i)
                distance_rows.append(distances.astype(np.float32))
        margins = (
            np.array(distance_rows)[:, selected] * np.float32(radius / 2)
            + _ROUNDING_TOLERANCE
        )
        return cls(pivots[selected], margins)

    def place(self, vectors: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each vector's home cell and the other cells it is replicated to."""
        similarities = _normalize_vectors(vectors, self.pivots.shape[1]) @ self.pivots.T
        home_cells = similarities.argmax(axis=1)
        replica_mask = (
            similarities.max(axis=1, keepdims=True) - similarities
            <= self.margins[home_cells]
        )
        replica_mask[np.arange(len(home_cells)), home_cells] = False
        return pa.array(home_cells), list_array(
            np.nonzero(replica_mask)[1], replica_mask.sum(axis=1)
        )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare a tile's hosts with each other, or with a second partition of hosts or guests."""
    tile = tile.sort_by("first")
    ids, n_copies, home_cells, parts = (
        tile[name].to_numpy() for name in ("first", "n_copies", "home", "part")
    )
    cell, low, high, n_dims = (
        tile[name][0].as_py() for name in ("cell", "low", "high", "width")
    )
    vectors = _scaled_values(tile["embedding"])[0].reshape(-1, n_dims)
    sq_norms = (vectors**2).sum(axis=1)
    unit_vectors = vectors / np.sqrt(sq_norms)[:, None]
    left_rows = np.flatnonzero(parts == low)
    right_rows = np.flatnonzero(parts == high)
    replica_cells, n_replicas = flatten_lists(tile["visits"])
    # If two vectors are replicated to each other's cells, count the pair only in the lower cell.
    in_lower_cell = np.zeros((len(tile), MAX_PIVOTS), bool)
    in_lower_cell[lengths_to_row_indices(n_replicas), replica_cells] = (
        replica_cells < cell
    )

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    targets = unit_vectors[right_rows].T
    for offset in range(0, len(left_rows), _ROWS_PER_BATCH):
        chunk = left_rows[offset : offset + _ROWS_PER_BATCH]
        cosines = (unit_vectors[chunk] @ targets).ravel()
        candidates = np.flatnonzero(cosines >= min_cosine - 1e-12)
        left = chunk[candidates // len(right_rows)]
        right = right_rows[candidates % len(right_rows)]
        is_match = (
            left < right if low == high else ~in_lower_cell[left, home_cells[right]]
        )
        # Recheck pairs near the threshold with a formula whose rounding is the same in every tile.
        for pair in np.flatnonzero(
            is_match & (cosines[candidates] < min_cosine + 1e-12)
        ):
            a, b = left[pair], right[pair]
            is_match[pair] = (
                vectors[a] @ vectors[b] / np.sqrt(sq_norms[a] * sq_norms[b])
                >= min_cosine
            )
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, n_copies[right])
        np.add.at(n_links, right, n_copies[left])
        union_edges(roots, left, right)
    return pa.table({"first": ids, "n_links": n_links, "root": ids[roots]}).filter(
        n_links > 0
    )


def _scaled_values(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return values and lengths, scaling each vector by a power of 2 so squares cannot overflow."""
    values, lengths = flatten_lists(vectors)
    values = values.astype(np.float64)
    max_abs = np.maximum.reduceat(np.abs(values), lengths_to_offsets(lengths)[:-1])
    return np.ldexp(values, -np.frexp(max_abs)[1].repeat(lengths)), lengths


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """L2-normalize, then truncate or zero-pad to `n_dims`. Resizing never increases a distance."""
    values, lengths = _scaled_values(vectors)
    rows = lengths_to_row_indices(lengths)
    columns = concat_ranges(np.zeros_like(lengths), lengths)
    values /= np.sqrt(np.bincount(rows, values**2))[rows]
    matrix = np.zeros((len(lengths), n_dims))
    in_bounds = columns < n_dims
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix
