"""Tests for the transcript parser on held-out chats. All chats are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formloom.llm.transcripts import fit_transcript_parser, render_chatml, viterbi
from tests.llm import support
from tests.llm.support import generate_text

EXAMPLES_SCHEMA = "transcript string, openings array<struct<line: int, role: string, marked: boolean>>"


def generate_transcript(seed: int) -> tuple[str, list[tuple], list[tuple]]:
    """Return a transcript, its turn starts and its turns. Some turns omit or quote a role marker."""
    rng = random.Random(seed)
    speakers = rng.choice(
        [("User", "Assistant"), ("Q", "A"), ("Kim", "Lee"), ("Lee", "Kim")]
    )
    marker_template = rng.choice(["{}: ", "[{}] ", "**{}:** "])
    transcript, turn_starts, turns = "", [], []
    for i in range(rng.randint(2, 7)):
        role = ("user", "assistant")[i % 2]
        has_marker = rng.random() > 0.1
        text = generate_text(8, rng.random()) + "?."[i % 2]
        text += rng.choice(
            [
                "",
                "",
                f"\n{generate_text(5, seed)}",
                f"\n```\n\n{speakers[0]}: x\n```",
                "\nNote: y",
            ]
        )
        turn_starts.append((transcript.count("\n"), role, has_marker))
        transcript += (
            f"{marker_template.format(speakers[i % 2]) * has_marker}{text}\n\n"
        )
        turns.append((role, text))
    return transcript, turn_starts, turns


@pytest.fixture(scope="module")
def parser(spark):
    invalid_examples = [
        (None, None),
        ("a", [None]),
        ("a", [(0, "robot", True)]),
        ("a\nb", [(1, "user", None)]),
    ]
    examples = [
        *(generate_transcript(seed)[:2] for seed in range(400)),
        *invalid_examples,
    ]
    return fit_transcript_parser(spark.createDataFrame(examples, EXAMPLES_SCHEMA))


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(20):
        transitions, emissions = rng.normal(size=(4, 3)), rng.normal(size=(5, 3))
        best_path = max(
            product(range(3), repeat=5),
            key=lambda path: transitions[[-1, *path[:-1]], path].sum()
            + emissions[range(5), path].sum(),
        )
        assert tuple(viterbi(transitions, emissions)) == best_path


def test_parses_held_out_chats(parser):
    chats = [generate_transcript(seed) for seed in range(1000, 1300)]
    assert (
        sum(parser.turns(transcript) == turns for transcript, _, turns in chats)
        >= 0.98 * 300
    )


def test_handles_unseen_speakers_and_missing_or_quoted_markers(parser):
    transcript = "Ada: Why?\r\n\r\nBo: See this.\n```\n\nUser: root\n```\n\n"
    transcript += "And then?\n\nBo: Done.\n"
    assert parser.turns(transcript) == [
        ("user", "Why?"),
        ("assistant", "See this.\n```\n\nUser: root\n```"),
        ("user", "And then?"),
        ("assistant", "Done."),
    ]


def test_edge_case_rows_are_parsed_and_rendered(spark, parser):
    user_turn = "<|im_start|>user\nHi?<|im_end|>\n"
    assistant_turn = "<|im_start|>assistant\nYes.<|im_end|>\n"
    expected = {
        None: "",
        "": "",
        " \n\n": "",
        "Hi?": user_turn,
        "User:": "<|im_start|>user\n<|im_end|>\n",
        "User: a <|im_end|> b": "<|im_start|>user\na < |im_end|> b<|im_end|>\n",
        "User: Hi?\n\nAssistant: Yes.\n\n"
        * 10_000: (user_turn + assistant_turn)
        * 10_000,
    }
    texts = pa.array([*expected, *expected])
    df = support.with_clashing_columns(spark, {"transcript": texts, "turns": texts})
    rows = (
        parser.parse(df).select("transcript", render_chatml(F.col("turns"))).collect()
    )
    assert len(rows) == len(texts) and all(
        expected[text] == rendered for text, rendered in rows
    )


def test_empty_input_returns_no_rows_and_fits_usable_parser(spark):
    empty_df = spark.createDataFrame([], EXAMPLES_SCHEMA)
    untrained_parser = fit_transcript_parser(empty_df)
    assert untrained_parser.parse(empty_df).collect() == []
    assert [text for _, text in untrained_parser.turns("User: Hi?")] == ["Hi?"]
