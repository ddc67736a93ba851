"""Synthetic documents and pure-Python reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_data_dir

# Names that operators use for their own output and intermediate columns.
CLASHING_COLUMNS = (
    "block",
    "shard",
    "slot",
    "key",
    "root",
    "kept",
    "score",
    "count",
    "part",
    "row",
    "item",
    "weight",
    "first",
    "digest",
    "start",
    "ids",
    "n_words",
    "remainder",
    "rank",
    "odd.name",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "a b \x1c c",
    "É é 漢字 🙂 \x00 é",
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate text from random synthetic words, so that repeated trigrams are unlikely."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ten",
        "ru",
        "sé",
        "an",
        "or",
        "ing",
        "the",
        "bu",
        "st",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def with_clashing_columns(spark, columns: dict[str, pa.Array]):
    n_rows = len(next(iter(columns.values())))
    extra_columns = {
        name: pa.array(["extra"] * n_rows, pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(extra_columns | columns)).repartition(3)


def make_documents_df(
    spark, rows: Iterable[tuple[int | None, str | None]], lang: str | None = "en"
):
    """Build a DataFrame from (doc_id, text) rows, adding `lang` and `CLASHING_COLUMNS`."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array([lang] * len(rows), pa.string()),
    }
    return with_clashing_columns(spark, columns)


def with_edge_case_ids(
    texts: dict[int, str | None],
) -> list[tuple[int | None, str | None]]:
    """Return the corpus plus a null ID, a duplicate row and a duplicate ID with truncated text."""
    doc_id, text = next(item for item in texts.items() if item[1])
    return [*texts.items(), (None, text), (doc_id, text), (doc_id, text[:-1])]


def read_stored_rows(name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{name}.parquet").to_pylist()


def read_stored_texts() -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_stored_rows("documents")}


def collect_by_id(df, *columns: str) -> dict:
    """Collect a dict mapping the first column, which must be unique, to a tuple of the rest."""
    rows = df.select(*columns).collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
