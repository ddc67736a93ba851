"""Compute term frequencies for a batch of texts directly from their bytes.

A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from formloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
)

N_TERMS = 1 << 20
_SEPARATOR = b"\0"
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_CHUNK_BYTES + 1)], np.uint64)


def build_postings(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return postings as (term id, text index, count) arrays, sorted by term id.

    Terms are hashed into `N_TERMS` buckets. Texts must not be null.
    """
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    data = _SEPARATOR.join([b"", *encoded_texts, _SEPARATOR * _CHUNK_BYTES]).translate(
        _CASE_FOLD_TABLE
    )
    boundaries = np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != 0))
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    terms_per_text = np.diff(
        starts.searchsorted(
            lengths_to_offsets([len(text) + 1 for text in encoded_texts])
        )
    )
    posting_keys = (
        _hash_runs(data, starts, lengths).view(np.int64) & N_TERMS - 1
    ) << 32
    posting_keys |= lengths_to_row_indices(terms_per_text)
    posting_keys.sort()
    run_starts, counts = find_runs(posting_keys)
    posting_keys = posting_keys.take(run_starts)
    return posting_keys >> 32, posting_keys & 0xFFFFFFFF, counts


def _hash_runs(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each run of bytes in full, chunk by chunk. Most runs fit in a single chunk."""
    chunks = np.ndarray(len(data) - _CHUNK_BYTES + 1, "<u8", data, strides=(1,))
    hashes = chunks[starts] & _CHUNK_MASKS.take(lengths, mode="clip")
    long_runs = np.flatnonzero(lengths > _CHUNK_BYTES)
    n_extra = (lengths[long_runs] - 1) // _CHUNK_BYTES
    rows = long_runs.repeat(n_extra)
    offsets = _CHUNK_BYTES * concat_ranges(np.ones_like(n_extra), n_extra)
    extra_chunks = chunks[starts[rows] + offsets] & _CHUNK_MASKS.take(
        lengths[rows] - offsets, mode="clip"
    )
    np.add.at(hashes, rows, mix64(extra_chunks) * (offsets + 1).view(np.uint64))
    return mix64(hashes)
