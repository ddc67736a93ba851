"""Split texts into short, overlapping fragments so that identical byte windows can be grouped.

A window's anchor is its minimizer: the smallest hash among its substrings of about half its length.
See Roberts et al., "Reducing storage requirements for biological sequence comparison" (2004).
Identical windows have the same anchor regardless of position. A fragment is a run of consecutive
windows that share an anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from formloom.llm.arrays import (
    binary_array,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
)

_BYTE_HASHES = mix64(np.arange(1, 257))
_CACHE_CHUNK_SIZE = 1 << 14


class Fragments(NamedTuple):
    """Runs of consecutive windows over texts concatenated into one byte array."""

    anchors: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray

    def take(self, rows: np.ndarray) -> Fragments:
        return Fragments(*(column[rows] for column in self))

    def cut(self, max_windows: int | np.ndarray) -> Fragments:
        """Split the fragments so that each contains at most `max_windows` windows."""
        n_splits = -(-self.n_windows // max_windows)
        rows = lengths_to_row_indices(n_splits)
        step = np.broadcast_to(max_windows, len(n_splits))[rows]
        offsets = concat_ranges(np.zeros_like(n_splits), n_splits) * step
        anchors, texts, starts, n_windows = self.take(rows)
        return Fragments(
            anchors, texts, starts + offsets, np.minimum(n_windows - offsets, step)
        )

    def contents(self, data: np.ndarray, window_size: int) -> pa.BinaryArray:
        lengths = self.n_windows + window_size - 1
        width = int(lengths.max(initial=1))
        rows = sliding_window_view(np.pad(data, (0, width)), width)[self.starts]
        return binary_array(rows[np.arange(width) < lengths[:, None]], lengths)


def find_fragments(
    data: np.ndarray, lengths: np.ndarray, window_size: int
) -> Fragments:
    """Return fragments, ordered by position, that cover each window of each text exactly once."""
    anchors = [np.zeros(0, np.uint64)]
    starts = [np.zeros(0, np.int64)]
    for offset in range(0, len(data) - window_size + 1, _CACHE_CHUNK_SIZE):
        # Overlap chunks by one window to detect runs that cross a chunk boundary.
        overlap = min(offset, 1)
        minimizers = _window_anchors(
            data[offset - overlap : offset + _CACHE_CHUNK_SIZE + window_size - 1],
            window_size,
        )
        run_starts = find_runs(minimizers)[0][overlap:]
        anchors.append(minimizers[run_starts])
        starts.append(run_starts + offset - overlap)
    anchors = np.concatenate(anchors)
    starts = np.concatenate(starts)
    stops = np.append(starts[1:], len(data))

    eligible_texts = np.flatnonzero(lengths >= window_size)
    text_starts = lengths_to_offsets(lengths)[eligible_texts]
    window_stops = text_starts + lengths[eligible_texts] - window_size + 1
    first_run = np.searchsorted(starts, text_starts, "right") - 1
    n_runs = np.searchsorted(starts, window_stops) - first_run
    rows = concat_ranges(first_run, n_runs)
    starts = np.maximum(starts[rows], text_starts.repeat(n_runs))
    stops = np.minimum(stops[rows], window_stops.repeat(n_runs))
    return Fragments(
        anchors[rows], eligible_texts.repeat(n_runs), starts, stops - starts
    ).cut(window_size)


def _window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute each window's minimizer, building substring hashes and sliding minima by doubling."""
    anchor_bytes = window_size // 2 + 1
    hashes, span = _BYTE_HASHES.take(data), 1
    while span < anchor_bytes:
        step = min(span, anchor_bytes - span)
        hashes = hashes[:-step] * (_BYTE_HASHES[span.bit_length()] | 1) + hashes[step:]
        span += step
    while span < window_size:
        step = min(span - anchor_bytes + 1, window_size - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes
