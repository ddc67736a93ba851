"""Split texts into dictionary-encoded words, so each distinct word is processed once per batch."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from formloom.llm.arrays import lengths_to_row_indices, as_contiguous_array


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    distinct: pa.Array
    codes: np.ndarray  # Index of each word in `distinct`
    owners: np.ndarray  # Index of the text each word belongs to
    n_texts: int

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, given as one count per distinct word, over the words of each text."""
        return np.bincount(self.owners, weights[self.codes], self.n_texts).astype(
            np.int64
        )


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into non-empty words on ASCII whitespace (space and U+0009 to U+000D)."""
    word_lists = pc.ascii_split_whitespace(as_contiguous_array(texts))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = lengths_to_row_indices(word_lists.value_lengths().to_numpy())
    non_empty = codes != encoded.dictionary.index("").as_py()
    return Words(
        encoded.dictionary, codes[non_empty], text_indices[non_empty], len(texts)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def word_buckets(words: pa.Array, n_buckets: int) -> np.ndarray:
    return (hash_words(words) % n_buckets).astype(np.int64)
