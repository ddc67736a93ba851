"""Parse delimited files into records in parallel across input splits.

A quoted cell may contain newlines, so a task that starts mid-file cannot know whether it is inside
quotes. A first pass computes each split's final quote state for both possible initial states, and
chaining the results in file order resolves the actual states. Each task then assembles its lines
into records. Only records that span a split boundary are shuffled, and nothing is persisted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.shipping import ship_library
from formloom.sources.storage import escape_glob_path

MAX_RECORD_BYTES = 64 << 20
_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_LAST_POSITION = 1 << 62
_OUTCOMES_SCHEMA = (
    "file string, start long, length long, starts_open boolean,"
    " ends_open boolean, ends_a_record boolean, is_broken boolean"
)
_FRAGMENTS_SCHEMA = "file string, split long, place long, found_in long, record binary"


def read_records(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Return each non-blank `record` with its sort keys `file`, `split` and `place`.

    A file's first record has split 0 and place 0. A quote only begins quoting at the start of a
    cell and is a literal character elsewhere. This call eagerly scans the files once and raises
    `ValueError` if a quoted cell is not properly terminated.
    """
    ship_library(spark)
    # Split sizes depend on the core count, which may change between scans, so pin the setting.
    if spark.conf.get(_MIN_SPLITS_SETTING, None) is None:
        spark.conf.set(_MIN_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    lines_df = spark.read.text(escape_glob_path(path), lineSep="\n").selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length AS length",
        "binary(value) AS line",
    )
    scanner = _QuoteScanner(separator)
    quoted_df = lines_df.filter(F.col("line").cast("string").contains('"'))
    ends_by_file = _resolve_split_ends(
        path, quoted_df.mapInArrow(scanner.outcomes, _OUTCOMES_SCHEMA).collect()
    )

    extract = partial(_extract_records, scanner, ends_by_file)
    raw_records_df = lines_df.mapInArrow(partial(extract, False), _FRAGMENTS_SCHEMA)
    records_df = raw_records_df.selectExpr(
        "file", "split", "place", "string(record) AS record"
    )
    open_ends = [
        end
        for ends in ends_by_file.values()
        for end in ends
        if end.open_since is not None
    ]
    if not open_ends:
        return records_df
    # All splits of a file have the same length, except the last.
    spanned_offsets = {
        start
        for ends in ends_by_file.values()
        for end, next_end in zip(ends, ends[1:])
        if end.open_since is not None
        for start in range(end.start, next_end.start + 1, end.length)
    }
    cross_split_df = (
        lines_df.filter(f"start IN ({', '.join(map(str, spanned_offsets))})")
        .mapInArrow(partial(extract, True), _FRAGMENTS_SCHEMA)
        .groupBy("file", "split", "place")
        .agg(F.expr(r"listagg(string(record), '\n') WITHIN GROUP (ORDER BY found_in)"))
    )
    return records_df.union(cross_split_df)


class _SplitEnd(NamedTuple):
    """End state of a split with quotes. `open_since` is the open record's first split, if any."""

    start: int
    length: int
    open_since: int | None


def _resolve_split_ends(path: str, outcomes: Iterable) -> dict[str, list[_SplitEnd]]:
    """Resolve the actual end state of each split with quotes from its two candidate outcomes."""
    ends_by_file = {}
    for file, rows in groupby(sorted(outcomes), itemgetter(0)):
        ends_by_file[file], open_since, first_split_end = [], None, 0
        for start, (if_closed, if_open) in groupby(rows, itemgetter(1)):
            outcome = if_closed if open_since is None else if_open
            if outcome.is_broken or (
                outcome.starts_open and start - first_split_end > MAX_RECORD_BYTES
            ):
                open_since = start if open_since is None else open_since
                break
            if not outcome.ends_open:
                open_since = None
            elif outcome.ends_a_record or open_since is None:
                open_since = start
                first_split_end = start + outcome.length
            ends_by_file[file].append(_SplitEnd(start, outcome.length, open_since))
        if open_since is not None:
            raise ValueError(
                f"{path}: broken quoting in {file}, after byte {open_since}"
            )
    return ends_by_file


@dataclass(frozen=True)
class _QuoteScanner:
    separator: str

    def follow(self, lines: pa.Array, starts_open: bool) -> tuple[np.ndarray, bool]:
        """Flag lines ending inside quotes, and whether text trails such a cell's closing quote."""
        sep = rf"\x{{{ord(self.separator):x}}}"
        quoted = '(?:[^"]|"")*'
        unquoted = f'(?:[^"{sep}][^{sep}]*)?'
        opening = f'(?:(?:"{quoted}")?{unquoted}{sep})*"'
        has_quote = pc.match_substring_regex(lines, '"').to_numpy(zero_copy_only=False)
        if_closed, if_open, has_trailing_text = np.zeros((3, len(lines)), bool)
        if_open[:] = True
        for mask, pattern in (
            (if_closed, f"^{opening}{quoted}$"),
            (if_open, f'^(?:{quoted}"{unquoted}{sep}{opening})?{quoted}$'),
            (has_trailing_text, rf'^{quoted}"[^"\r{sep}]'),
        ):
            mask[has_quote] = pc.match_substring_regex(lines.filter(has_quote), pattern)
        # Each line preserves the quote state, toggles it, or sets it regardless of the prior state.
        toggled = np.cumsum(if_closed & ~if_open) % 2 == 1
        last_set = np.maximum.accumulate(
            np.where(if_closed == if_open, np.arange(len(lines)), -1)
        )
        ends_open = (
            np.where(last_set < 0, starts_open, (if_open ^ toggled)[last_set]) ^ toggled
        )
        return ends_open, bool(
            (has_trailing_text & np.append(starts_open, ends_open[:-1])).any()
        )

    def outcomes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each split's end state for both initial states: outside and inside quotes."""
        for (file, start, length), chunks in _group_by_split(batches):
            candidates = [
                dict(
                    starts_open=state,
                    ends_open=state,
                    ends_a_record=False,
                    is_broken=False,
                )
                for state in (False, True)
            ]
            for _, lines in chunks:
                for candidate in candidates:
                    ends_open, is_broken = self.follow(lines, candidate["ends_open"])
                    candidate["ends_open"] = bool(ends_open[-1])
                    candidate["ends_a_record"] |= not ends_open.all()
                    candidate["is_broken"] |= is_broken
            split = {"file": file, "start": start, "length": length}
            yield pa.RecordBatch.from_pylist(
                [split | candidate for candidate in candidates]
            )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Group a task's lines by input split, in chunks that each come from a single batch."""

    def iter_chunks() -> Iterator[tuple[tuple, pa.Array]]:
        for batch in batches:
            run_ends = (
                pc.run_end_encode(batch[name]).run_ends for name in ("file", "start")
            )
            stops = np.union1d(*run_ends).tolist()
            for i, stop in zip([0, *stops], stops):
                yield tuple(col[i].as_py() for col in batch.columns[:3]), batch["line"][
                    i:stop
                ]

    return groupby(iter_chunks(), itemgetter(0))


def _extract_records(
    scanner: _QuoteScanner,
    ends_by_file: dict[str, list[_SplitEnd]],
    cross_split: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield single-split records or, if `cross_split`, fragments of records that span splits."""
    for (file, start, length), chunks in _group_by_split(batches):
        open_since = _find_open_record_start(ends_by_file.get(file, []), start, length)
        pending, n_records = pa.array([], pa.binary()), 0
        for _, lines in chunks:
            ends_open, _ = scanner.follow(
                lines, open_since is not None or len(pending) > 0
            )
            offsets = np.append(0, len(pending) + 1 + np.flatnonzero(~ends_open))
            lines = pa.concat_arrays([pending, lines.cast(pa.binary())])
            records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")
            pending = lines[offsets[-1] :]
            if open_since is not None and len(records):
                if cross_split:
                    yield _pieces(file, open_since, _LAST_POSITION, start, records[:1])
                open_since, records = None, records[1:]
            if not cross_split:
                records = records.filter(
                    pc.invert(pc.match_substring_regex(records, r"^\r?$"))
                )
                yield _pieces(file, start, n_records, start, records)
                n_records += len(records)
        if cross_split and len(pending):
            fragment = pa.array([b"\n".join(pending.to_pylist())])
            first_split = start if open_since is None else open_since
            yield _pieces(file, first_split, _LAST_POSITION, start, fragment)
        elif len(pending) and start == n_records == 0:
            raise ValueError(
                f"the header of {file} does not end within its first {length} bytes"
            )


def _find_open_record_start(
    ends: list[_SplitEnd], start: int, length: int
) -> int | None:
    index = bisect_left(ends, start, key=itemgetter(0))
    for end in ends[max(0, index - 1) : index + 1]:
        if (
            end[:2] != (start, length)
            and start - end.length < end.start < start + length
        ):
            raise RuntimeError(
                "the settings for splitting files changed; open the file again"
            )
    return ends[index - 1].open_since if index else None


def _pieces(
    file: str, split: int, position: int, source_split: int, records: pa.Array
) -> pa.RecordBatch:
    n = len(records)
    return pa.record_batch(
        {
            "file": pa.repeat(file, n),
            "split": np.full(n, split),
            "place": position + np.arange(n),
            "found_in": np.full(n, source_split),
            "record": records,
        }
    )
