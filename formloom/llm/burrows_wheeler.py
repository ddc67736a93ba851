"""Build the suffix array, Burrows-Wheeler transform and bounded LCP array of a byte string."""

from __future__ import annotations

import numpy as np

from formloom.llm.arrays import concat_ranges


def transform(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and Burrows-Wheeler transform of `data` with a sentinel appended.

    The sentinel is symbol 0 and each byte is encoded as its value plus one. Each pass sorts by as
    many ranks from the previous pass as fit into 64 bits alongside the position.
    """
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    n = len(symbols)
    position_bits = n.bit_length()
    positions = np.arange(n, dtype=np.uint64)
    ranks = symbols.astype(np.uint64)
    rank_bits = 9
    prefix_length = 1
    while True:
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for step in range(1, max(2, ranks_per_key)):
            keys <<= rank_bits
            keys |= np.roll(ranks, -step * prefix_length)
        if ranks_per_key >= 2:
            packed = np.sort(keys << position_bits | positions)
            suffix_array = (packed & ((1 << position_bits) - 1)).view(np.int64)
        else:
            suffix_array = np.argsort(keys)
        keys = keys[suffix_array]
        dense_ranks = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
        if dense_ranks[-1] == n - 1:
            return suffix_array, symbols[suffix_array - 1]
        ranks[suffix_array] = dense_ranks.view(np.uint64)
        rank_bits = int(dense_ranks[-1]).bit_length()
        prefix_length = prefix_length * max(2, ranks_per_key)


def bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array from a BWT, capping values at `max_lcp`.

    Follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
    based on the Burrows-Wheeler transform" (2013). Suffixes that share a prefix of length d form an
    interval. Extending it backwards by each preceding symbol gives the intervals for length d + 1.
    If one ends at an unvisited position, the LCP there is d, and only those intervals are extended
    further. The search stops at `max_lcp`, regardless of repeat length.
    """
    n = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(n, np.int32)
    lf_mapping[symbol_order] = np.arange(n)
    # For each row, find the previous and next occurrence of its BWT symbol.
    same_symbol = np.diff(bwt[symbol_order]) == 0
    prev_occurrence = np.full(n, -1, np.int32)
    next_occurrence = np.full(n, n, np.int32)
    prev_occurrence[symbol_order[1:]] = np.where(same_symbol, symbol_order[:-1], -1)
    next_occurrence[symbol_order[:-1]] = np.where(same_symbol, symbol_order[1:], n)

    lcp = np.full(n + 1, max_lcp, np.int32)
    lcp[[0, n]] = 0
    starts = np.array([0], np.int32)
    stops = np.array([n], np.int32)
    for depth in range(max_lcp):
        widths = stops - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows.compress(prev_occurrence.take(rows) < starts.repeat(widths))
        last_rows = rows.compress(next_occurrence.take(rows) >= stops.repeat(widths))
        starts = np.sort(lf_mapping.take(first_rows))
        stops = np.sort(lf_mapping.take(last_rows)) + 1
        unvisited = lcp.take(stops) == max_lcp
        starts = starts.compress(unvisited)
        stops = stops.compress(unvisited)
        lcp[stops] = depth
    return lcp[:n]
