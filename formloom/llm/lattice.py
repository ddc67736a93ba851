"""Segment text into vocabulary pieces with a streaming Viterbi search.

For a unigram model, the best path maximizes the sum of piece scores. A BPE model does not score
paths, but its output is the unique path on which every adjacent pair of pieces is reproduced by
running BPE on that pair alone (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The same search therefore reproduces BPE exactly when all other transitions are disallowed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache
from math import inf

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 18


class Lattice:
    """Viterbi segmenter for a vocabulary given as a mapping from piece to score."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores = scores
        self._unbeatable = 0.0 if by_merges else inf
        self.longest = max(map(len, scores))
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(
                piece, (piece, len(piece), 0.0 if by_merges else score)
            )
        self._pieces.make_automaton()
        self._may_follow = (
            lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
            if by_merges
            else lambda *pair: True
        )

    def segment(self, text: str) -> Iterator[str]:
        """Yield the pieces of `text` as they become final. Every character must itself be a piece.

        A path can only be extended from the last `longest` boundaries. Once the paths to all of
        these share a boundary, the pieces before it are emitted and their state is discarded. Ties
        are broken in favour of the longer last piece.
        """
        # Boundary (index of the preceding character) -> (score, previous boundary, piece).
        paths = {-1: (0.0, -1, "")}
        committed = -1
        next_flush = 2 * self.longest
        may_follow = self._may_follow
        current_end = -1
        best_score = 0.0
        max_score = self._unbeatable
        for end, (piece, length, piece_score) in self._pieces.iter(text):
            if end != current_end:
                if end >= next_flush:
                    common_boundary = _last_common_boundary(
                        paths, range(end - self.longest, end)
                    )
                    yield from _backtrack_pieces(paths, committed, common_boundary)
                    for boundary in range(committed, common_boundary):
                        del paths[boundary]
                    committed = common_boundary
                    next_flush = 2 * end - common_boundary
                current_end, best_score = end, -inf
            elif best_score == max_score:
                continue
            score, _, prev_piece = paths[end - length]
            if score + piece_score > best_score and may_follow(prev_piece, piece):
                best_score = score + piece_score
                paths[end] = best_score, end - length, piece
        yield from _backtrack_pieces(paths, committed, len(text) - 1)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE merging (best score first, leftmost on ties) reproduces this pair."""
        parts = list(left + right)
        get_score = self._scores.get
        while True:
            merge_scores = [get_score(a + b, -inf) for a, b in zip(parts, parts[1:])]
            if (best_score := max(merge_scores, default=-inf)) == -inf:
                return parts == ([left, right] if left else [right])
            index = merge_scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


def _last_common_boundary(paths: dict[int, tuple], survivors: range) -> int:
    """Return the last boundary shared by all survivor paths."""
    heads = set(survivors)
    while len(heads) > 1:
        last = max(heads)
        heads.remove(last)
        heads.add(paths[last][1])
    return heads.pop()


def _backtrack_pieces(paths: dict[int, tuple], start: int, end: int) -> Iterator[str]:
    pieces = []
    while end > start:
        _, end, piece = paths[end]
        pieces.append(piece)
    return reversed(pieces)
