"""Parse plain-text chat transcripts into turns and render them as ChatML.

Speaker markers vary in style, can be missing, and can be quoted inside a turn, so lines cannot be
classified independently. A hidden Markov model labels them with three states per role: starts a
turn with a marker, starts a turn without one, or continues a turn. Viterbi decoding over the
features of all lines yields the turns.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.llm.arrays import lengths_to_offsets
from formloom.llm.corpus import sanitize_text
from formloom.llm.tasks import slice_by_size, apply_array_udf, aggregate_counts

ROLES = ("system", "user", "assistant")
MARKED, UNMARKED, CONTINUED = _KINDS = range(3)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_NAME = r"[^\W\d_][\w.'-]{0,19}(?: \w[\w.'-]{0,19})?"
_MARKER = re.compile(
    r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
    rf"(?:\[({_NAME})\]:?|<\|?({_NAME})\|?>|\*\*({_NAME})(?::\*\*|\*\*:)|#+ ({_NAME})(?::|$)"
    rf"|({_NAME}):)(?: |$)"
)
_END_PUNCTUATION = ".?!:,"
# Cardinality of each line feature: name, context, speaker rank, length and end punctuation.
_FEATURE_SIZES = np.array([4096, 3 * 4, 5, 12, len(_END_PUNCTUATION) + 1])
_FEATURE_OFFSETS = lengths_to_offsets(_FEATURE_SIZES)
_SMOOTHING = 0.01
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


@dataclass(frozen=True)
class TranscriptParser:
    """Hidden Markov model that splits transcripts into turns.

    `steps` holds the transition log probabilities, with the initial distribution as its last row.
    `emissions` holds the log probability of each feature value in each state.
    """

    roles: tuple[str, ...]
    steps: np.ndarray
    emissions: np.ndarray

    def parse(self, df: DataFrame) -> DataFrame:
        """Add or replace a `turns` column of (`role`, `text`) structs parsed from `transcript`.

        Markers and blank lines around a turn are stripped and CRLF is normalized to LF; all other
        text is preserved. A null or blank transcript has no turns. Ties between equally likely
        paths go to the earlier role. Rows are parsed independently; empty input gives empty output.
        """

        def parse_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.turns(text) for text in texts.to_pylist()], _TURNS_TYPE
            )

        schema = "array<struct<role: string, text: string>>"
        turns = apply_array_udf(
            df.sparkSession, sanitize_text("transcript"), parse_batch, schema
        )
        return df.withColumn("turns", turns)

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        lines = _split_lines(transcript)
        line_numbers, features, marker_ends = _extract_line_features(lines)
        log_likelihoods = self.emissions[features].sum(axis=1)
        log_likelihoods[marker_ends == 0, MARKED :: len(_KINDS)] = -np.inf
        roles, kinds = np.divmod(viterbi(self.steps, log_likelihoods), len(_KINDS))
        turn_starts = np.flatnonzero(kinds != CONTINUED)
        turns = []
        for start, end_line in zip(
            turn_starts, [*line_numbers[turn_starts[1:]], len(lines)]
        ):
            body = lines[line_numbers[start] : end_line]
            body[0] = (
                body[0][marker_ends[start] :] if kinds[start] == MARKED else body[0]
            )
            non_blank = [i for i, line in enumerate(body) if line.strip()] or [0, -1]
            turns.append(
                (
                    self.roles[roles[start]],
                    "\n".join(body[non_blank[0] : non_blank[-1] + 1]),
                )
            )
        return turns


def fit_transcript_parser(
    examples: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptParser:
    """Estimate transition and emission probabilities from all labelled transcripts.

    Each example has a `transcript` and its `openings`, which give each turn's zero-based start
    `line`, its `role`, and whether it is `marked`. An example is skipped if its openings are null,
    use an unknown role, or do not assign the first non-blank line to a turn. With no examples, all
    valid transitions are equally likely.
    """
    roles, n_values = tuple(roles), int(_FEATURE_OFFSETS[-1])
    n_states = len(roles) * len(_KINDS)

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        count_matrix = counts.reshape(-1, n_states)
        for rows in slice_by_size(batch["transcript"]):
            for transcript, openings in zip(*batch[rows].to_pydict().values()):
                line_numbers, features, _ = _extract_line_features(
                    _split_lines(transcript)
                )
                if states := _labelled_states(line_numbers, openings or [], roles):
                    prev_state_rows = n_values + np.array([n_states, *states[:-1]])
                    np.add.at(
                        count_matrix,
                        (np.column_stack([features, prev_state_rows]).T, states),
                        1,
                    )

    labelled = examples.select(
        sanitize_text("transcript").alias("transcript"), "openings"
    )
    counts = aggregate_counts(
        labelled, update_counts, (n_values + n_states + 1) * n_states
    ).reshape(-1, n_states)
    *feature_counts, transition_counts = np.split(counts, _FEATURE_OFFSETS[1:])
    emissions = np.concatenate(
        [_smoothed_log_probs(values, axis=0) for values in feature_counts]
    )
    # Treat unseen values, such as a new speaker's name, as uninformative. Do the same for a missing
    # name, which the context feature already captures.
    emissions[counts[:n_values].sum(axis=1) == 0] = 0
    emissions[_FEATURE_OFFSETS[[0, 2]]] = 0
    transitions = _smoothed_log_probs(transition_counts, axis=1)
    role, kind = np.divmod(np.arange(n_states + 1), len(_KINDS))
    transitions[(kind[:-1] == CONTINUED) & (role[:, None] != role[:-1])] = -np.inf
    return TranscriptParser(roles, transitions, emissions)


def render_chatml(turns: Column) -> Column:
    """Render turns as ChatML, escaping `<|` as `< |` so that text cannot end its turn early."""

    def render_turn(turn: Column) -> Column:
        text = F.replace(turn["text"], F.lit("<|"), F.lit("< |"))
        parts = (
            F.lit(TURN_START),
            turn["role"],
            F.lit("\n"),
            text,
            F.lit(f"{TURN_END}\n"),
        )
        return F.concat_ws("", *parts)

    return F.concat_ws("", F.transform(turns, render_turn))


def viterbi(transitions: np.ndarray, log_likelihoods: np.ndarray) -> np.ndarray:
    """Return the most likely state sequence, given each line's log likelihood in each state."""
    path = np.zeros(len(log_likelihoods), np.int64)
    if len(log_likelihoods):
        backpointers = np.zeros(log_likelihoods.shape, np.int16)
        best_scores = transitions[-1] + log_likelihoods[0]
        for line in range(1, len(log_likelihoods)):
            scores = best_scores[:, None] + transitions[:-1]
            backpointers[line] = scores.argmax(axis=0)
            best_scores = scores.max(axis=0) + log_likelihoods[line]
        path[-1] = best_scores.argmax()
        for line in range(len(log_likelihoods) - 1, 0, -1):
            path[line - 1] = backpointers[line, path[line]]
    return path


def _split_lines(transcript: str) -> list[str]:
    return transcript.replace("\r\n", "\n").split("\n")


def _extract_line_features(
    lines: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line numbers, features and marker end offsets of the non-blank lines.

    The context feature crosses the marker style (none, the transcript's most common, or another)
    with the line's position (first, in a code block, after a blank line, or after text). The
    speaker rank is the order in which the marker's name first appeared.
    """
    markers = {
        line_number: _MARKER.match(line)
        for line_number, line in enumerate(lines)
        if line.strip()
    }
    style_counts = Counter(marker.lastindex for marker in markers.values() if marker)
    dominant_style = max(style_counts, key=style_counts.get, default=None)
    rows, speaker_ranks, in_code = [], {}, False
    for line_number, marker in markers.items():
        name_bucket = speaker_rank = style = marker_end = 0
        if marker:
            name = marker[marker.lastindex].lower().encode()
            name_bucket = 1 + zlib.crc32(name) % (_FEATURE_SIZES[0] - 1)
            speaker_rank = min(
                4, speaker_ranks.setdefault(name_bucket, len(speaker_ranks) + 1)
            )
            style = 1 + (marker.lastindex != dominant_style)
            marker_end = marker.end()
        position = 0 if not rows else 1 if in_code else 2 + (line_number - 1 in markers)
        text = lines[line_number][marker_end:].strip()
        length = min(11, len(text).bit_length())
        punctuation = 1 + _END_PUNCTUATION.find(text[-1:] or " ")
        rows.append(
            (
                line_number,
                name_bucket,
                4 * style + position,
                speaker_rank,
                length,
                punctuation,
                marker_end,
            )
        )
        in_code ^= text.count("```") % 2 == 1
    table = np.array(rows, np.int64).reshape(-1, len(_FEATURE_SIZES) + 2)
    return table[:, 0], table[:, 1:-1] + _FEATURE_OFFSETS[:-1], table[:, -1]


def _labelled_states(
    line_numbers: np.ndarray, openings: list[dict], roles: tuple[str, ...]
) -> list[int]:
    """Return each line's state, or an empty list if the openings are invalid or incomplete."""
    if not all(turn and turn["role"] in roles for turn in openings):
        return []
    turns_by_line = {turn["line"]: turn for turn in openings}
    states = []
    for line_number in line_numbers.tolist():
        if turn := turns_by_line.get(line_number):
            role_offset = roles.index(turn["role"]) * len(_KINDS)
            states.append(role_offset + (MARKED if turn["marked"] else UNMARKED))
        elif states:
            states.append(role_offset + CONTINUED)
        else:
            return []
    return states


def _smoothed_log_probs(counts: np.ndarray, axis: int) -> np.ndarray:
    smoothed = counts + _SMOOTHING
    return np.log(smoothed / smoothed.sum(axis=axis, keepdims=True))
