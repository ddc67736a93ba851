"""Build the SCD Type 2 history of answers: every value with its validity period."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formloom.functions.cells import (
    evaluate_once,
    quote_identifier,
    string_array_literal,
)
from formloom.names import get_data_columns, get_id_columns
from formloom.operators.changes import is_delete
from formloom.operators.joins import join_by_key, join_strategy
from formloom.operators.tables import melt, union_all
from formloom.sources.scratch import materialize, scratch_path

MAX_GATHERED_ROWS = 64
_VERSION_ORDER = ("valid_from", "change_id")


def answer_history(
    releases: Mapping[datetime, DataFrame], changes: DataFrame
) -> DataFrame:
    """Return `valid_from` and `valid_to` per row key, `column_name` and run of the same `answer`.

    Every key has a version at the time of each release, empty if the release lacks it, and one for
    each change to it. Timestamp ties are resolved by the highest change id, and duplicate rows in a
    version by the greatest string value. `valid_to` is null for current answers.

    Each row is shuffled once, with only its non-empty cells, and compared with the other rows of
    its key. Hot keys, with over `MAX_GATHERED_ROWS` rows, are compared cell by cell to avoid
    collecting large groups into arrays.
    """
    key = get_id_columns(changes.columns)
    answer_columns = {
        name
        for export in releases.values()
        for name in get_data_columns(export.columns)
    }
    changes = changes.withColumnRenamed("saved_at", "valid_from")
    sources = [
        export.withColumns(
            {"valid_from": F.lit(time), "change_id": F.lit(None).cast("bigint")}
        )
        for time, export in releases.items()
    ]
    keys = union_all(df.select(*key) for df in [*sources, changes])
    hot_keys = (
        keys.groupBy(*key)
        .count()
        .filter(F.col("count") > MAX_GATHERED_ROWS)
        .drop("count")
    )
    hot_keys = materialize(hot_keys, scratch_path(changes.sparkSession, "crowded-keys"))
    hot_keys = hot_keys.hint(join_strategy(hot_keys))
    return union_all(
        build_history(
            [join_by_key(df, hot_keys, key, how) for df in sources],
            join_by_key(changes, hot_keys, key, how),
            list(releases),
            sorted(answer_columns),
        )
        for build_history, how in (
            (_history_by_key, "left_anti"),
            (_history_by_cell, "left_semi"),
        )
    )


def answers_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the history rows that were valid at `timestamp`."""
    still_valid = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return history.filter((F.col("valid_from") <= timestamp) & still_valid)


def _history_by_key(
    sources: list[DataFrame],
    changes: DataFrame,
    times: list[datetime],
    answer_columns: list[str],
) -> DataFrame:
    """Build the history by collecting each key's rows into an array.

    A cell is encoded as its column's zero-padded index in `answer_columns`, followed by its answer.
    """
    key = get_id_columns(changes.columns)
    n_digits = len(str(len(answer_columns)))

    def encode_rows(df: DataFrame, has_answers: Column) -> DataFrame:
        present_columns = set(df.columns)
        cells_sql = ", ".join(
            f"if(string({quote_identifier(name)}) <> '', '{index:0{n_digits}}' || {quote_identifier(name)}, '')"
            for index, name in enumerate(answer_columns)
            if name in present_columns
        )
        cells = F.array_remove(F.expr(f"array({cells_sql})").cast("array<string>"), "")
        cells = F.when(has_answers, cells).otherwise(string_array_literal([]))
        return df.select(
            *key, F.struct(*_VERSION_ORDER, cells.alias("cells")).alias("row")
        )

    encoded = union_all(
        [
            *(encode_rows(df, F.lit(True)) for df in sources),
            encode_rows(changes, ~is_delete()),
        ]
    )
    versions_sql = f"""
        transform(
            transform(
                transform(times, t -> filter(rows, r -> r.valid_from <=> t)),
                rivals -> sort_array(flatten(
                    filter(rivals, r -> r.change_id <=> array_max(rivals.change_id)).cells))),
            cells -> filter(cells, (cell, i) -> i + 1 = size(cells)
                OR NOT startswith(get(cells, i + 1), left(cell, {n_digits}))))"""
    new_cells_sql = "if(n = 0, cells, array_except(cells, get(versions, n - 1)))"
    valid_to_sql = "get(filter(times, (t, i) -> i > n AND NOT array_contains(versions[i], cell)), 0)"
    return (
        encoded.groupBy(*key)
        .agg(F.collect_list("row").alias("rows"))
        .withColumn(
            "times", F.sort_array(F.array_union("rows.valid_from", F.lit(times)))
        )
        .select(*key, "times", evaluate_once(F.expr(versions_sql)).alias("versions"))
        .select("*", F.posexplode_outer("versions").alias("n", "cells"))
        .selectExpr(
            *key,
            "times[n] AS valid_from",
            f"inline(transform({new_cells_sql}, cell -> struct(cell, {valid_to_sql}))) AS (cell, valid_to)",
        )
        .select(
            *key,
            string_array_literal(answer_columns)[
                F.substring("cell", 1, n_digits).cast("int")
            ].alias("column_name"),
            F.substr("cell", F.lit(n_digits + 1)).alias("answer"),
            "valid_from",
            "valid_to",
        )
    )


def _history_by_cell(
    sources: list[DataFrame],
    changes: DataFrame,
    times: list[datetime],
    answer_columns: list[str],
) -> DataFrame:
    key = get_id_columns(changes.columns)
    cells = union_all(
        melt(
            df,
            [*key, *_VERSION_ORDER],
            [c for c in df.columns if c in answer_columns],
            "column_name",
        )
        for df in [*sources, changes.filter(~is_delete())]
    )

    # Most keys never change between releases, so only changed keys need a list of their versions.
    start = F.col("valid_from")
    next_release = F.array_min(
        F.array(*(F.when(start < time, F.lit(time)) for time in times))
    )
    versions = _changed_versions(changes, times, key)
    periods = (
        join_by_key(cells, versions, [*key, "valid_from"])
        .filter("change_id <=> winner")
        .groupBy(
            *key,
            "column_name",
            start,
            F.coalesce("until", next_release).alias("valid_to"),
        )
        .agg(F.max("answer").alias("answer"))
    )
    return _merge_adjacent_periods(periods, [*key, "column_name"])


def _changed_versions(
    changes: DataFrame, times: list[datetime], key: list[str]
) -> DataFrame:
    """Return one row per changed key and timestamp.

    `winner` is the highest change id at that timestamp, and `until` is the key's next timestamp.
    """
    releases = changes.select(*key, F.explode(F.lit(times)), F.lit(None))
    by_timestamp = (
        changes.select(*key, *_VERSION_ORDER)
        .union(releases)
        .groupBy(*key, "valid_from")
    )
    next_timestamp = F.lead("valid_from").over(
        Window.partitionBy(key).orderBy("valid_from")
    )
    return by_timestamp.agg(F.max("change_id").alias("winner")).withColumn(
        "until", next_timestamp
    )


def _merge_adjacent_periods(periods: DataFrame, cell_key: list[str]) -> DataFrame:
    """Merge adjacent periods that have the same answer (gaps and islands).

    Only the first and last period of each run are kept, so a multi-period run ends in the next row.
    """
    window = Window.partitionBy(cell_key).orderBy("valid_from")
    start, end = (
        F.struct("answer", F.col(x).alias("at")) for x in ("valid_from", "valid_to")
    )
    flagged = periods.withColumns(
        {
            "opens": ~F.lag(end).over(window).eqNullSafe(start),
            "closes": ~F.lead(start).over(window).eqNullSafe(end),
        }
    )
    next_end = F.lead("valid_to").over(window)
    run_end = F.when(F.col("closes"), F.col("valid_to")).otherwise(next_end)
    runs = (
        flagged.filter("opens OR closes")
        .withColumn("valid_to", run_end)
        .filter("opens")
    )
    return runs.select(*cell_key, "answer", "valid_from", "valid_to")
