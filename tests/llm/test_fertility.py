"""Tests for the quality rules, checked against reference counts and tokenizer output."""

from __future__ import annotations

import base64
import math
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from formloom.llm import queries
from formloom.llm.fertility import apply_quality_rules
from formloom.llm.vocabularies import load_piece_processor, vocabulary_path
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import get_data_dir

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def run_quality_rules(df):
    return apply_quality_rules(df, queries.PIECE_MODEL, queries.BYTE_VOCABULARY)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def sample_words(sentence: str, seed: int = 0) -> str:
    return " ".join(random.Random(seed).choices(sentence.split(), k=80))


def test_metrics_match_reference_counts_and_full_text_tokenization(spark):
    half_repeated = (
        f"{generate_text(15, 1)} {generate_text(30, 2)} {generate_text(15, 1)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a a a a",
        "x\n \n \nx\nx\r\nx \n",
        "<b>#1 & 50%</b> | $*",
        generate_text(49, 3),
        generate_text(50, 3),
        half_repeated,
        f"{half_repeated} {generate_text(3, 1)}",
        generate_text(50_000, 4),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, None)]
    results = run_quality_rules(make_documents_df(spark, rows, lang=None)).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )

    model = load_piece_processor(vocabulary_path(queries.PIECE_MODEL))
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    for row in results:
        text = dict(rows)[row.doc_id]
        assert tuple(row[name] for name in BASE_COLUMNS) == reference_counts(text)
        assert row.kept == (not row.base_failed)
        normalized = " ".join(split_words(text))
        pieces = model.encode(normalized) or [0]
        probabilities = [count / len(pieces) for count in Counter(pieces).values()]
        assert row.chars_per_piece == row.word_chars / len(pieces)
        assert row.chars_per_token == row.word_chars / len(
            tokenizer.encode(f" {normalized}")
        )
        assert row.byte_fallback == sum(map(model.is_byte, pieces)) / len(pieces)
        assert row.entropy == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )


def test_bands_reject_junk_and_keep_prose_in_any_script(spark):
    rng = random.Random(0)
    english = (
        "people often gather around the market during winter because several farmers bring fresh "
        "bread while children follow their parents through narrow streets toward the river"
    )
    # The junk is synthetic: random bytes, runic characters, digits and repeated characters.
    cases = [
        (
            None,
            sample_words(
                "люди часто собираются на рынке зимой потому что там есть свежий хлеб"
            ),
        ),
        (None, sample_words("人们 经常 在 市场 聚集 因为 那里 有 新鲜 的 面包 孩子")),
        ("byte_fallback", " ".join("abc" + chr(0x16A0 + n % 70) for n in range(70))),
        ("short_tokens", " ".join(str(rng.randrange(10**6)) for _ in range(80))),
        ("low_entropy", " ".join("ha" * (20 + n) for n in range(60))),
        (
            "unusual_for_language",
            " ".join(base64.b64encode(rng.randbytes(30)).decode() for _ in range(80)),
        ),
        *((None, sample_words(english, seed)) for seed in range(30)),
    ]
    result_df = run_quality_rules(
        make_documents_df(spark, enumerate(text for _, text in cases))
    )
    assert collect_by_id(result_df, "doc_id", "reason", "kept") == {
        doc_id: (reason, reason is None) for doc_id, (reason, _) in enumerate(cases)
    }
    scripts = collect_by_id(result_df, "doc_id", "script")
    assert [scripts[n][0] for n in range(4)] == ["Cyrillic", "Han", "Latin", "Common"]


def test_report_matches_reference_counts_and_keeps_good_documents(spark):
    report = collect_by_id(
        queries.quality_rule_results(spark, get_data_dir("sf0.01")),
        "doc_id",
        *BASE_COLUMNS,
        "kept",
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in support.read_stored_rows("documents", "sf0.01")
    }
    assert {k: v[:-1] for k, v in report.items()} == {
        k: reference_counts(v) for k, v in texts.items()
    }
    good_rows = [
        report[x["doc_id"]]
        for x in support.read_stored_rows("labels", "sf0.01")
        if x["quality"]
    ]
    kept_flags = [kept for *_, base_failed, kept in good_rows if not base_failed]
    assert sum(kept_flags) >= 0.99 * len(kept_flags)


def test_bands_reject_labelled_junk_that_passes_base_rules(spark):
    data_dir = get_data_dir("sf0.1")
    base_passed_df = queries.quality_rule_results(spark, data_dir).where(
        "NOT base_failed"
    )
    labelled = base_passed_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    keep_rate = labelled.groupby("quality")["kept"].mean()
    assert keep_rate[0] < 2 / 3 and keep_rate[1] >= 0.99


@pytest.mark.parametrize("n_copies, ending", [(50, ""), (200, ""), (50, " {}")])
def test_duplicate_junk_does_not_widen_language_band(spark, n_copies, ending):
    good_ids = {
        x["doc_id"]
        for x in support.read_stored_rows("labels", "sf0.01")
        if x["quality"]
    }
    rows = support.read_stored_rows("documents", "sf0.01")
    texts = [x["text"] for x in rows if x["doc_id"] in good_ids and x["lang"] == "en"]
    texts = [text for text in texts if not reference_counts(text)[-1]][:100]
    # The junk is synthetic: base64-encoded random bytes, copied exactly or with a numeric suffix.
    rng = random.Random(0)
    junk = " ".join(base64.b64encode(rng.randbytes(30)).decode() for _ in range(80))
    copies = [junk + ending.format(n) for n in range(n_copies)]
    results = (
        run_quality_rules(make_documents_df(spark, enumerate(copies + texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert {row.reason for row in results[:n_copies]} == {"unusual_for_language"}
    assert sum(row.kept for row in results[n_copies:]) >= 99


def test_empty_input_returns_no_rows(spark):
    assert run_quality_rules(make_documents_df(spark, [])).collect() == []


def test_corpus_without_words_fails_base_rules(spark):
    assert collect_by_id(
        run_quality_rules(make_documents_df(spark, [(1, None)])), "doc_id", "reason"
    ) == {1: ("base",)}
