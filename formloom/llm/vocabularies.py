"""Tokenize individual words with a public vocabulary and cache the results."""

from __future__ import annotations

import gc
import os
import threading
from base64 import b64decode
from collections.abc import Callable
from functools import lru_cache, partial, wraps
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from formloom.llm.arrays import slice_by_weight
from formloom.llm.memory import release_freed_memory

T = TypeVar("T")

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
RANK_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_CACHE_BYTES = 48 << 20
_IDLE_SECONDS = 20
_BYTES_PER_CALL = 1 << 16
_ID_LIST_TYPE = pa.list_(pa.int32())


def vocabulary_path(name: str) -> str:
    """Resolve a bare file name against `TOKENIZER_DIR`. The file must exist on every executor."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def cache_until_idle(load: Callable[[str], T]) -> Callable[[str], T]:
    """Cache the results of `load` by path, evicting each entry after an idle timeout.

    Python workers are reused across jobs, so the memory has to be freed for the next job.
    """
    cache: dict[str, T] = {}
    timers: dict[str, threading.Timer] = {}

    def evict(path: str) -> None:
        cache.pop(path, None)
        gc.collect()
        release_freed_memory()

    @wraps(load)
    def load_cached(path: str) -> T:
        if path in timers:
            timers[path].cancel()
        value = cache[path] = cache.get(path) or load(path)
        timers[path] = threading.Timer(_IDLE_SECONDS, evict, [path])
        timers[path].daemon = True
        timers[path].start()
        return value

    return load_cached


class WordTokenCache:
    """Size-bounded LRU cache that maps words to their token ids."""

    def __init__(
        self,
        encode: Callable[[list[str]], list | pa.Array],
        max_bytes: int = WORD_CACHE_BYTES,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)
        self._idle = np.zeros(0, np.int32)

    def ids(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding cache misses. Words must be distinct."""
        distinct_words = distinct_words.cast(pa.string())
        positions = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        token_ids = self._ids.take(cache_indices)
        self._idle += 1
        self._idle[cache_indices] = 0
        self._forget()
        return token_ids

    def _learn(self, words: pa.Array) -> None:
        batches = slice_by_weight(pc.binary_length(words).to_numpy(), _BYTES_PER_CALL)
        ids = [
            pa.array(self._encode(words[batch].to_pylist()), _ID_LIST_TYPE)
            for batch in batches
        ]
        # Use the system memory pool because an idle cache is released from another thread.
        self._words = pa.concat_arrays([self._words, words], pa.system_memory_pool())
        self._ids = pa.concat_arrays([self._ids, *ids], pa.system_memory_pool())
        self._idle = np.pad(self._idle, (0, len(words)))

    def _forget(self) -> None:
        while self._words.nbytes + self._ids.nbytes > self._max_bytes and len(
            self._idle
        ):
            most_recent = np.sort(np.argsort(self._idle)[: len(self._idle) * 3 // 4])
            self._words, self._ids = self._words.take(most_recent), self._ids.take(
                most_recent
            )
            self._idle = self._idle[most_recent]


@cache_until_idle
def get_word_token_cache(path: str) -> WordTokenCache:
    """Return this worker's token cache for a SentencePiece `.model` or a `.tiktoken` ranks file.

    tiktoken vocabularies include spaces in tokens, so their words are encoded with a leading space.
    """
    if path.endswith(".model"):
        return WordTokenCache(partial(load_piece_processor(path).encode, num_threads=1))
    with open(path, "rb") as ranks_file:
        ranks = {
            b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file)
        }
    encoding = Encoding(
        path, pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return WordTokenCache(
        lambda words: [encoding.encode_ordinary(f" {word}") for word in words]
    )


@lru_cache(maxsize=2)
def load_piece_processor(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def byte_fallback_ids(path: str) -> list[int]:
    """Return a SentencePiece model's ids for bytes 0-255, or `[]` if it has no byte fallback."""
    processor = load_piece_processor(path)
    ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    return ids if processor.is_byte(ids[0]) else []
