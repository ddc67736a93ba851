"""Tests for streaming segmentation, checked against `sentencepiece` and a brute-force search."""

from __future__ import annotations

import tracemalloc
from collections.abc import Iterator

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formloom.llm import queries
from formloom.llm.lattice import Lattice
from formloom.llm.pieces import (
    PieceCodec,
    decode_pieces,
    encode_and_verify,
    encode_pieces,
)
from formloom.llm.queries import PIECE_MODEL
from formloom.llm.vocabularies import load_piece_processor, vocabulary_path
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import get_data_dir

SCORES = {
    "a": -3.0,
    "b": -2.5,
    "ab": -4.0,
    "ba": -3.5,
    "aa": -6.5,
    "aba": -5.0,
    "bbab": -6.0,
}


@pytest.fixture(scope="module")
def model():
    return load_piece_processor(vocabulary_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(vocabulary_path(PIECE_MODEL))


def all_path_scores(text: str) -> Iterator[float]:
    if not text:
        yield 0.0
    for piece, score in SCORES.items():
        if text.startswith(piece):
            yield from (
                score + suffix_score
                for suffix_score in all_path_scores(text[len(piece) :])
            )


@settings(deadline=None, database=None)
@given(st.text("ab", max_size=20))
def test_unigram_segmentation_is_optimal(text):
    pieces = list(Lattice(SCORES, by_merges=False).segment(text))
    assert "".join(pieces) == text
    assert sum(SCORES[piece] for piece in pieces) == max(all_path_scores(text))


def test_segmentation_memory_overhead_is_bounded():
    lattice = Lattice(SCORES, by_merges=False)
    text = "abbabaabbb" * 5000
    tracemalloc.start()
    n_chars = sum(map(len, lattice.segment(text)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The matcher copies the text at 4 bytes per character. A full lattice would need over 100.
    assert n_chars == len(text) and peak < 5 * len(text)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(" ▁theins=-.\né", max_size=150), min_size=1, max_size=4
    )
)
def test_ids_match_sentencepiece(model, codec, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == model.encode(texts)


def test_edge_case_rows_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41>",
        f"  a{' ' * 77}b ",
        "=" * 3001,
        generate_text(20_000, 0).replace(" ", ""),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded_df = encode_pieces(make_documents_df(spark, rows), PIECE_MODEL)
    results = decode_pieces(encoded_df, PIECE_MODEL, target="key").collect()
    assert len(results) == len(rows)
    for row in results:
        assert (row.ids, row.key) == (model.encode(row.text or ""), row.text or "")


def test_decode_handles_null_control_and_invalid_ids(spark, model):
    # Ids 1 and 2 are control tokens, and id 258 is the byte 0xFF.
    id_lists = [
        None,
        [],
        [1, *model.encode("Hi there"), 2],
        [258],
        [*model.encode("a"), None, -1, 10**6],
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(enumerate(id_lists), "n int, ids array<int>"), PIECE_MODEL
    )
    texts = [row.text for row in decoded_df.orderBy("n").collect()]
    assert texts == ["", "", "Hi there", "�", "a" + " ⁇ " * 3]


def test_verification_flags_only_literal_whitespace_marker(spark):
    verified_df = encode_and_verify(
        make_documents_df(spark, enumerate(["a▁b", *EDGE_CASE_TEXTS])), PIECE_MODEL
    )
    assert [row.doc_id for row in verified_df.collect() if not row.restored] == [0]


def test_report_matches_sentencepiece(spark, model):
    report_df = queries.piece_round_trip(spark, get_data_dir("sf0.001"))
    expected = {
        doc_id: (model.encode(text), True)
        for doc_id, text in support.read_stored_texts().items()
    }
    assert collect_by_id(report_df, "doc_id", "ids", "restored") == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), PIECE_MODEL), PIECE_MODEL
        ).collect()
        == []
    )
