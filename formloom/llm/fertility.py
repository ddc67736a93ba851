"""Quality rules based on repetition counts and tokenizer fertility under public vocabularies.

Prose in each language has a typical number of characters per token. Encoded data, leftover markup
and mojibake have far fewer or trigger byte fallback, and filler text has low entropy. Words are
tokenized as if separated by single spaces, so layout does not affect the token metrics.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formloom.llm.arrays import flatten_lists, lengths_to_row_indices, find_runs
from formloom.llm.corpus import sanitize_text
from formloom.llm.tasks import apply_array_udf, materialize
from formloom.llm.vocabularies import (
    byte_fallback_ids,
    vocabulary_path,
    get_word_token_cache,
)
from formloom.llm.words import Words, split_words
from formloom.operators.joins import join_by_key

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class ScriptThresholds(NamedTuple):
    """Quality thresholds for one script. Characters-per-token limits apply to both vocabularies."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_fallback: float
    min_relative_entropy: float = 0.4


# Thresholds are loose because English-centric vocabularies encode other scripts as bytes.
SCRIPT_THRESHOLDS = {
    "Common": ScriptThresholds(1.2, 7.0, 0.1),
    "Latin": ScriptThresholds(1.0, 7.0, 0.25),
    "Cyrillic": ScriptThresholds(0.6, 6.0, 0.25),
    "Greek": ScriptThresholds(0.5, 5.0, 0.4),
    "Arabic": ScriptThresholds(0.5, 5.0, 0.4),
    "Hebrew": ScriptThresholds(0.4, 5.0, 0.6),
    "Han": ScriptThresholds(0.3, 3.0, 0.7),
    "Hiragana": ScriptThresholds(0.3, 3.0, 0.6),
    "Katakana": ScriptThresholds(0.3, 4.0, 0.6),
    "Hangul": ScriptThresholds(0.3, 3.0, 0.7),
    "Other": ScriptThresholds(0.2, 5.0, 1.0, 0.2),
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RATE_COLUMNS = (
    "chars_per_piece",
    "chars_per_token",
    "byte_fallback",
    "entropy",
    "relative_entropy",
)
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        "script string",
        *(f"{x} double" for x in _RATE_COLUMNS),
    ]
)
_ENTROPY_HORIZON = 1024
_FERTILITY_COLUMNS = ("chars_per_piece", "chars_per_token")


def apply_quality_rules(
    documents: DataFrame,
    piece_model: str,
    byte_vocabulary: str,
    script_thresholds: Mapping[str, ScriptThresholds] = SCRIPT_THRESHOLDS,
    min_tolerance: float = 1.1,
) -> DataFrame:
    """Return `doc_id`, `lang`, the `compute_text_metrics` fields, `base_failed`, `reason` and `kept`.

    `piece_model` is a SentencePiece model, and `byte_vocabulary` is a `.tiktoken` ranks file.
    A text fails the base rules if it has fewer than 50 words, or over half of them are in repeated
    trigrams. Otherwise it must meet its script's thresholds, if any, and its language's bounds (see
    `compute_language_bounds`): a range for each vocabulary and a lower bound for entropy. Texts are
    deduplicated when computing these bounds. `reason` names the first failed rule; all limits are
    inclusive.

    Null or empty text has no words and fails. A null language forms its own group. Every row is
    evaluated regardless of its id, including duplicates. Other columns are ignored, and empty
    input produces empty output.
    """
    paths = vocabulary_path(piece_model), vocabulary_path(byte_vocabulary)
    metrics = apply_array_udf(
        documents.sparkSession,
        sanitize_text(),
        lambda x: compute_text_metrics(x, *paths),
        _METRICS_SCHEMA,
    )
    digest = F.xxhash64("text").alias("digest")
    metrics_df = documents.select("doc_id", "lang", digest, metrics.alias("measures"))
    metrics_df = metrics_df.select("doc_id", "lang", "digest", "measures.*")
    metrics_df = materialize(metrics_df, "fertility").withColumn(
        "base_failed",
        F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
    )
    result_df = metrics_df.withColumn("length_class", F.floor(F.log2("n_words")))
    language_keys = ["lang", "script"]
    entropy_keys = ["lang", "script", "length_class"]
    passed_df = result_df.filter("NOT base_failed").select(
        "digest", *entropy_keys, *_FERTILITY_COLUMNS, "entropy"
    )
    inliers_df = passed_df = materialize(passed_df.distinct(), "distinct-rates")
    for metric in _FERTILITY_COLUMNS:
        bounds_df = materialize(
            compute_language_bounds(passed_df, metric, language_keys, min_tolerance),
            "bands",
        )
        result_df = join_by_key(result_df, bounds_df, language_keys)
        inliers_df = join_by_key(inliers_df, bounds_df, language_keys).filter(
            _within_bounds(metric)
        )
    # Entropy increases with length, so compare texts of similar length. Low-quality texts could
    # dominate a length bucket, so exclude rows outside the fertility bounds.
    bounds_df = materialize(
        compute_language_bounds(inliers_df, "entropy", entropy_keys, min_tolerance),
        "bands",
    )
    result_df = join_by_key(result_df, bounds_df, entropy_keys)
    result_df = result_df.select(
        *metrics_df.columns, _first_failed_rule(script_thresholds).alias("reason")
    )
    return result_df.drop("digest").withColumn("kept", F.col("reason").isNull())


def compute_language_bounds(
    metrics_df: DataFrame, metric: str, group_keys: list[str], min_tolerance: float
) -> DataFrame:
    """Compute per-group outlier bounds for a metric, as `lowest_{metric}` and `highest_{metric}`.

    On a log scale, the bounds lie six median absolute deviations from the median (three
    interquartile ranges for a symmetric distribution), and at least a factor of `min_tolerance`.
    Unlike a quartile, both medians are robust to outliers that make up less than half the rows.
    Both are computed from a histogram of all rows with 1% bins.
    """
    group_window = Window.partitionBy(group_keys)

    def with_median(histogram_df: DataFrame, value: Column, name: str) -> DataFrame:
        cdf = F.sum("count").over(group_window.orderBy(value)) / F.sum("count").over(
            group_window
        )
        upper_half_df = histogram_df.withColumn(name, F.when(cdf >= 0.5, value))
        return upper_half_df.withColumn(name, F.min(name).over(group_window))

    histogram_df = metrics_df.groupBy(
        *group_keys, F.round(F.log(metric), 2).alias("step")
    ).count()
    log_bin, median = F.col("step"), F.col("median")
    histogram_df = with_median(
        with_median(histogram_df, log_bin, "median"),
        F.abs(log_bin - median),
        "deviation",
    )
    margin = F.greatest(6 * F.col("deviation"), F.log(F.lit(min_tolerance)))
    bounds_df = histogram_df.select(
        *group_keys, F.exp(median - margin), F.exp(median + margin)
    )
    return bounds_df.toDF(
        *group_keys, f"lowest_{metric}", f"highest_{metric}"
    ).distinct()


def _within_bounds(metric: str) -> Column:
    return F.expr(f"{metric} BETWEEN lowest_{metric} AND highest_{metric}")


def _first_failed_rule(script_thresholds: Mapping[str, ScriptThresholds]) -> Column:
    def get_threshold(name: str) -> Column:
        limits = [
            float(getattr(thresholds, name))
            for thresholds in script_thresholds.values()
        ]
        lookup = F.map_from_arrays(F.lit(list(script_thresholds)), F.lit(limits))
        return lookup.cast("map<string, double>")[F.col("script")]

    is_inlier = _within_bounds("chars_per_piece") & _within_bounds("chars_per_token")
    return (
        F.when(F.col("base_failed"), "base")
        .when(
            F.col("byte_fallback") > get_threshold("max_byte_fallback"), "byte_fallback"
        )
        .when(
            F.least(*_FERTILITY_COLUMNS) < get_threshold("min_chars_per_token"),
            "short_tokens",
        )
        .when(
            F.greatest(*_FERTILITY_COLUMNS) > get_threshold("max_chars_per_token"),
            "long_tokens",
        )
        .when(
            F.col("relative_entropy") < get_threshold("min_relative_entropy"),
            "low_entropy",
        )
        .when(~is_inlier | F.expr("entropy < lowest_entropy"), "unusual_for_language")
    )


def compute_text_metrics(
    texts: pa.Array, piece_model: str, byte_vocabulary: str
) -> pa.StructArray:
    """Compute quality metrics over each full text. Rates are 0 for a text with no words.

    - `n_words`, `word_chars`, and `n_symbols`, which counts the characters `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    - `script`: the script with the most letters, or `Common` if there are no letters.
    - `chars_per_piece` for a SentencePiece model, and `chars_per_token` for a byte-level vocabulary.
    - `byte_fallback`: the fraction of pieces that fall back to single bytes.
    - `entropy` of the pieces in bits, and `relative_entropy`: entropy divided by the maximum
      possible for the piece count, with the count capped at 1,024.
    """
    words = split_words(texts)
    pieces = get_word_token_cache(piece_model).ids(words.distinct)
    tokens = get_word_token_cache(byte_vocabulary).ids(words.distinct)
    n_chars = words.total(pc.utf8_length(words.distinct).to_numpy())
    n_pieces, n_tokens = (
        np.maximum(1, words.total(ids.value_lengths().to_numpy()))
        for ids in (pieces, tokens)
    )

    ids, pieces_per_word = flatten_lists(pieces.take(words.codes))
    piece_keys = np.sort(words.owners.repeat(pieces_per_word) << 32 | ids)
    starts, piece_counts = find_runs(piece_keys)
    text_indices, ids = piece_keys[starts] >> 32, piece_keys[starts] & 0xFFFFFFFF
    freqs = piece_counts / n_pieces[text_indices]
    entropy = np.bincount(text_indices, freqs * np.log2(1 / freqs), len(texts)).astype(
        float
    )
    n_fallback = np.bincount(
        text_indices,
        piece_counts * np.isin(ids, byte_fallback_ids(piece_model)),
        len(texts),
    )
    return pa.record_batch(
        {
            "n_words": words.counts(),
            "word_chars": n_chars,
            "n_symbols": words.total(
                pc.count_substring_regex(words.distinct, "[#*$%&|<>]").to_numpy()
            ),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": _count_repeated_words(words),
            "script": [_dominant_script(text) for text in texts.to_pylist()],
            "chars_per_piece": n_chars / n_pieces,
            "chars_per_token": n_chars / n_tokens,
            "byte_fallback": n_fallback / n_pieces,
            "entropy": entropy,
            "relative_entropy": entropy / np.log2(n_pieces.clip(2, _ENTROPY_HORIZON)),
        }
    ).to_struct_array()


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = lengths_to_row_indices(lines.value_lengths().to_numpy())
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    line_keys = np.sort((text_indices << 32 | codes)[has_word[codes]])
    return np.bincount(
        line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    # Pack each trigram's text index and word codes into one integer, re-indexing to avoid overflow.
    trigram_keys = words.owners[starts]
    base = len(words.distinct)
    for offset in range(3):
        if (int(trigram_keys.max(initial=0)) + 1) * base >> 63:
            trigram_keys = np.unique(trigram_keys, return_inverse=True)[1]
        trigram_keys = trigram_keys * base + words.codes[starts + offset]
    sorted_keys = np.sort(trigram_keys)
    repeated = pc.is_in(
        trigram_keys,
        value_set=pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]),
    )
    starts = starts[repeated.to_numpy(zero_copy_only=False)]
    covered = np.zeros(len(words.codes), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(words.owners[covered], minlength=words.n_texts)


def _dominant_script(text: str) -> str:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    counts = np.bincount(_script_table().take(code_points), minlength=1)
    counts[0] = 0
    return list(SCRIPT_THRESHOLDS)[counts.argmax()]


@lru_cache(maxsize=1)
def _script_table() -> np.ndarray:
    """Build a lookup table from code point to the index of its script in `SCRIPT_THRESHOLDS`."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    table = np.zeros(len(all_chars), np.uint8)
    names = list(SCRIPT_THRESHOLDS)
    patterns = {"Other": r"\pL+"} | {
        name: rf"(?V1)[\pL&&\p{{{name}}}]+" for name in names[1:-1]
    }
    for name, pattern in patterns.items():
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = names.index(name)
    return table
