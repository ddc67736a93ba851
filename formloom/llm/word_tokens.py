"""Encode batches of words with a `tokenizers` file, minimizing calls into the library."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from formloom.llm.arrays import binary_array, flatten_bytes, flatten_lists, list_array
from formloom.llm.vocabularies import WordTokenCache, cache_until_idle

# Latin and Cyrillic letters that remain a single letter after normalization and lowercasing.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įı-žА-я]+$"
_TRAILING_PUNCTUATION = ".,;:!?"
_WORDS_PER_TEXT = 200


class WordTokenizer:
    """Apply a tokenizer word by word. Raises `ValueError` if it does not discard whitespace.

    If the tokenizer is also case-insensitive and uses an end-of-word suffix, two optimizations
    apply without changing the ids. `River,` is looked up as `river` and `,`, which leaves far fewer
    distinct words to cache. Plain words are also joined and encoded as one text, then split at the
    end-of-word tokens.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        sample_text = " It's two\twords,\n\nor  3."
        if self._flat_ids([sample_text]) != self._flat_ids(sample_text.split()):
            raise ValueError(
                f"{path} gives white space a meaning, so it cannot work word by word"
            )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [i for token, i in vocab.items() if suffix and token.endswith(suffix)]
        ] = True
        split_ids = self._flat_ids(["river", _TRAILING_PUNCTUATION])
        self._has_shortcuts = bool(suffix) and split_ids == self._flat_ids(
            [f"RiVer{_TRAILING_PUNCTUATION}"]
        )
        self._memo = WordTokenCache(self._learn)

    def ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        is_plain = self._are_plain(stems)
        data, lengths = flatten_bytes(
            pc.if_else(is_plain, pc.ascii_lower(words), words)
        )
        stem_lengths = np.where(is_plain, pc.binary_length(stems).to_numpy(), lengths)
        segments = binary_array(
            data, np.column_stack([stem_lengths, lengths - stem_lengths]).ravel()
        )
        encoded = segments.dictionary_encode()
        ids, n_ids = flatten_lists(
            self._memo.ids(encoded.dictionary).take(encoded.indices)
        )
        return list_array(ids, n_ids[::2] + n_ids[1::2])

    def _learn(self, segments: list[str]) -> pa.ListArray:
        words = pa.array(segments, pa.string())
        is_plain = self._are_plain(words)
        plain_ids = self._plain_ids(words.filter(is_plain).to_pylist())
        other_ids = pa.array(
            self._encode(words.filter(~is_plain).to_pylist()), plain_ids.type
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _plain_ids(self, words: list[str]) -> pa.ListArray:
        starts = range(0, len(words), _WORDS_PER_TEXT)
        texts = [" ".join(words[start : start + _WORDS_PER_TEXT]) for start in starts]
        ids = np.array(self._flat_ids(texts), np.int32)
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return pa.array(self._encode(words), pa.list_(pa.int32()))
        return list_array(ids, np.diff(word_ends, prepend=-1))

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        matches = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        return matches & self._has_shortcuts

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            x.ids
            for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _flat_ids(self, texts: list[str]) -> list[int]:
        return [token_id for ids in self._encode(texts) for token_id in ids]


@cache_until_idle
def get_word_tokenizer(path: str) -> WordTokenizer:
    """Return this worker's tokenizer for a file, reusing its word cache across calls."""
    return WordTokenizer(path)
