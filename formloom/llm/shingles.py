"""Compute shingle sets, MinHash signatures and signature index keys for texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formloom.llm.arrays import mix64, lengths_to_offsets, find_runs
from formloom.llm.tasks import slice_by_size
from formloom.llm.words import hash_words, split_words

_SHINGLES_PER_BATCH = 1024
_PROBE_BITS = 16


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words as sorted 64-bit hashes.

    ASCII letters are lowercased first. A text shorter than `shingle_size` yields a single shingle
    of all its words, and a text with no words yields an empty set.
    """
    multipliers = mix64(np.arange(1, shingle_size + 1)) | 1
    sets = []
    for text_slice in slice_by_size(texts):
        words = split_words(pc.ascii_lower(texts[text_slice]))
        hashes = hash_words(words.distinct)[words.codes]
        shingles = mix64(hashes * multipliers[0])
        for offset in range(1, shingle_size):
            same_text = words.owners[offset:] == words.owners[:-offset]
            shingles[:-offset] += (
                mix64(hashes[offset:] * multipliers[offset]) * same_text
            )
        word_counts = words.counts()
        n_shingles = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        for start, count in zip(lengths_to_offsets(word_counts), n_shingles):
            text_shingles = np.sort(shingles[start : start + count])
            sets.append(text_shingles[find_runs(text_shingles)[0]])
    return sets


def meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, min_percent: int
) -> bool:
    """Check whether two sorted, non-empty sets have Jaccard similarity of at least `min_percent`."""
    if 100 * min(len(left), len(right)) < min_percent * max(len(left), len(right)):
        return False
    n_shared = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * n_shared >= min_percent * (len(left) + len(right) - n_shared)


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) of b-bit MinHash signatures (Li and König, 2010).

    A signature has `n_chunks` chunks of `chunk_length` symbols, each `bits` bits of one MinHash.
    By the pigeonhole principle, two signatures within Hamming distance `radius` have a chunk with
    at most `chunk_errors` mismatches. A probe is a chunk with that many positions omitted, so the
    two signatures match exactly on at least one probe. With the defaults, the false negative rate
    is below one in a million for pairs that are exactly 80% similar, and lower for closer pairs.
    """

    n_chunks: int = 24
    chunk_length: int = 5
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self):
        if not (0 <= self.chunk_errors < self.chunk_length and 1 <= self.bits <= 16):
            raise ValueError("a probe needs a symbol, and a symbol 1 to 16 bits")
        if not 0 < len(self.probes()) <= 1 << _PROBE_BITS:
            raise ValueError(f"an index needs 1 to {1 << _PROBE_BITS} probes")

    @property
    def length(self) -> int:
        return self.n_chunks * self.chunk_length

    @property
    def radius(self) -> int:
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def probes(self) -> np.ndarray:
        """Return the signature positions covered by each probe."""
        chunks = np.arange(self.length).reshape(self.n_chunks, self.chunk_length)
        probe_length = self.chunk_length - self.chunk_errors
        return np.array(
            [probe for chunk in chunks for probe in combinations(chunk, probe_length)]
        )

    def sign(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute b-bit MinHash signatures, one row per shingle set."""
        multipliers = (mix64(np.arange(1, self.length + 1)).astype(np.uint32) | 1)[
            :, None
        ]
        min_hashes = np.full(
            (len(sets), self.length), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                batch = (
                    shingles[start : start + _SHINGLES_PER_BATCH].astype(np.uint32) | 1
                )
                np.minimum(row, (multipliers * batch).min(axis=1), out=row)
        return (mix64(min_hashes) >> (64 - self.bits)).astype(np.int16)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature into one index key per probe, with the probe id in the low bits."""
        probes = self.probes()
        keys = np.zeros((len(signatures), len(probes)), np.uint64)
        for positions in probes.T:
            keys = mix64(keys + signatures[:, positions].astype(np.uint16))
        return keys << _PROBE_BITS | np.arange(len(probes), dtype=np.uint64)

    def reports(
        self, keys: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the candidate pairs that are within the Hamming radius.

        To avoid duplicates, a pair is reported only for the key of its first matching probe.
        """
        matches = left == right
        in_radius = np.flatnonzero(
            np.count_nonzero(matches, axis=1) >= self.length - self.radius
        )
        first_probe = matches[in_radius][:, self.probes()].all(axis=2).argmax(axis=1)
        return in_radius[first_probe == keys[in_radius] % (1 << _PROBE_BITS)]
