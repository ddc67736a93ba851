"""Tests for duplicate span removal, checked against a brute-force sliding-window scan."""

from __future__ import annotations

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formloom.llm import queries
from formloom.llm.burrows_wheeler import bounded_lcp_array, transform
from formloom.llm.census import MAX_KEY_COUNT
from formloom.llm.fragments import find_fragments
from formloom.llm.repeats import remove_duplicate_spans
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import get_data_dir, get_physical_plan

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=120).map(bytes)


def brute_force_repeats(texts: dict[int, str | None], width: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                mask[i : i + width] = b"x" * width
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(b for b, removed in zip(data, mask) if not removed),
        )
    return results


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES | st.binary(), st.integers(1, 60))
def test_lcp_array_matches_naive_suffix_sort(data, limit):
    suffix_array, bwt = transform(np.frombuffer(data, np.uint8))
    sorted_suffixes = sorted(data[i:] for i in range(len(data) + 1))
    assert [data[i:] for i in suffix_array] == sorted_suffixes
    expected_lcp = [
        min(limit, len(commonprefix(pair)))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert bounded_lcp_array(bwt, limit).tolist() == expected_lcp


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_BYTES, max_size=6), st.integers(1, 20))
def test_fragments_cover_each_window_once_with_consistent_anchor(texts, width):
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts], np.int64)
    fragments = find_fragments(np.frombuffer(data, np.uint8), lengths, width).cut(1)
    windows = fragments.contents(np.frombuffer(data, np.uint8), width).to_pylist()
    assert windows == [
        t[i : i + width] for t in texts for i in range(len(t) - width + 1)
    ]
    assert len(set(zip(windows, fragments.anchors))) == len(set(windows))


@pytest.mark.parametrize("width", [50, 12])
def test_spans_match_brute_force(spark, width):
    passage = generate_text(40, 0)
    long_text = generate_text(40_000, 1)
    fifty_chars = "0123456789ABCDEFGHIJKLMNO" * 2
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(seed % 9, seed)} {passage} {generate_text(seed % 7, -seed)}"
            for seed in range(MAX_KEY_COUNT)
        ),
        *(passage[rng.randrange(200) :][: rng.randrange(40, 90)] for _ in range(60)),
        *("".join(rng.choices("ab", [9, 1], k=300)) for _ in range(40)),
        *[
            fifty_chars[:49],
            fifty_chars[:25],
            fifty_chars[25:],
            f"<{fifty_chars}>",
            fifty_chars,
            generate_text(30, 2) * 3,
        ],
        *[
            "x" * 70_000,
            "x" * 60,
            long_text,
            f"{generate_text(20_000, 3)} {long_text[-300:]}",
        ],
    ]
    rng.shuffle(texts)
    corpus = dict(enumerate(texts, start=-5))
    df = make_documents_df(spark, support.with_edge_case_ids(corpus))
    deduped_df = remove_duplicate_spans(
        df, width, whole_characters=False, block_bytes=700_000
    )
    assert collect_by_id(
        deduped_df, "doc_id", "n_bytes", "spans", "remainder"
    ) == brute_force_repeats(corpus, width)


def test_spans_can_extend_to_character_boundaries(spark):
    # In UTF-8, é and ĩ share their last byte, and é and è share their first byte.
    df = make_documents_df(spark, [(1, "aéSHAREDéb"), (2, "cĩSHAREDèd")])
    assert collect_by_id(remove_duplicate_spans(df, 6), "doc_id", "remainder")[2] == (
        b"cd",
    )
    assert collect_by_id(remove_duplicate_spans(df, 6, False), "doc_id", "remainder")[
        2
    ] == (b"c\xc4\xa8d",)


def test_report_matches_brute_force_and_shuffles_text_once(spark):
    expected = {
        (
            doc_id,
            n_bytes,
            n_bytes - len(remainder),
            len(spans),
            hashlib.sha256(remainder).hexdigest(),
        )
        for doc_id, (n_bytes, spans, remainder) in brute_force_repeats(
            support.read_stored_texts(), 50
        ).items()
    }
    report_df = queries.repeated_passages(spark, get_data_dir("sf0.001"))
    assert set(map(tuple, report_df.collect())) == expected
    assert get_physical_plan(report_df).count("text:string") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).collect() == []


def test_texts_shorter_than_window_are_unchanged(spark):
    deduped_df = remove_duplicate_spans(
        make_documents_df(spark, [(1, None), (2, "same"), (3, "same")])
    )
    assert collect_by_id(deduped_df, "doc_id", "remainder") == {
        1: (b"",),
        2: (b"same",),
        3: (b"same",),
    }
