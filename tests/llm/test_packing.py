"""Tests for sequence packing and retrieval, checked against tokenizer ids and the BM25 formula."""

from __future__ import annotations

import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from formloom.llm import queries, retrieval
from formloom.llm.packing import Bm25Index, fill_windows, pack_documents
from formloom.llm.retrieval import CorpusSearch
from formloom.llm.terms import N_TERMS, build_postings
from formloom.llm.vocabularies import WordTokenCache, cache_until_idle, vocabulary_path
from formloom.llm.word_tokens import WordTokenizer
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import get_data_dir


def tokenize_texts(texts: dict[int, str | None]) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY))
    return {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in texts.items()
    }


def assert_contiguous_pieces(pieces, group_col: str, offset_col: str) -> dict[int, int]:
    """Assert that each group's pieces are contiguous from offset 0 and return the group lengths."""
    ordered = pieces.sort_values([group_col, offset_col])
    assert (
        ordered.groupby(group_col)["length"].cumsum()
        == ordered[offset_col] + ordered["length"]
    ).all()
    return ordered.groupby(group_col)["length"].sum().to_dict()


def test_pieces_cover_every_token_once_and_fill_windows(spark):
    tricky_text = "It's ΣΟΦΟΣ İ 12 ́x a b\x85c <|endoftext|>! we 'll"
    texts = [
        *EDGE_CASE_TEXTS * 2,
        tricky_text,
        generate_text(30_000, 0),
        *(generate_text(n % 70, n) for n in range(300)),
    ]
    corpus = dict(enumerate(texts))
    df = make_documents_df(spark, support.with_edge_case_ids(corpus))
    pieces = pack_documents(df, queries.WORD_VOCABULARY, 2, 128, 100_000).toPandas()

    expected = tokenize_texts(corpus)
    assert assert_contiguous_pieces(pieces, "doc_id", "start") == {
        k: len(v) for k, v in expected.items()
    }
    for piece in pieces.itertuples():
        assert (
            piece.ids == expected[piece.doc_id][piece.start :][: piece.length].tobytes()
        )
        assert piece.doc_tokens == len(expected[piece.doc_id]) and piece.length > 0
    sequence_lengths = assert_contiguous_pieces(pieces, "sequence_id", "offset")
    underfilled_shards = [
        sequence >> 32 for sequence, length in sequence_lengths.items() if length < 128
    ]
    assert (
        max(sequence_lengths.values()) == 128
        and len(set(underfilled_shards)) == len(underfilled_shards) > 1
    )


def test_windows_group_documents_by_topic(spark):
    topics = [
        "river boat water fish",
        "piano violin song choir",
        "wheat farm barn horse",
    ]
    rows = [(n, f"the {topics[n % 3]} and {n % 10}") for n in range(48)]
    pieces = pack_documents(
        make_documents_df(spark, rows), queries.WORD_VOCABULARY, 2, 32
    ).toPandas()
    assert (pieces["doc_id"] % 3).groupby(pieces["sequence_id"]).nunique().max() == 1


def test_related_documents_are_packed_together_with_many_shards(spark):
    def make_topic_text(topic: int, n: int) -> str:
        return " ".join(
            ["the", f"own{n}", *(f"t{topic}w{w}" for w in range(20) if w != n % 20)]
        )

    rows = [(n, make_topic_text(n // 4, n)) for n in range(2000)]
    df = make_documents_df(spark, rows)
    pieces = pack_documents(df, queries.WORD_VOCABULARY, 2, 1024, 40_000).toPandas()
    assert (pieces["sequence_id"] // 2**32).nunique() >= 20
    same_topic_counts = pieces.groupby(["sequence_id", pieces["doc_id"] // 4])[
        "length"
    ].transform("size")
    # With random sharding, fewer than one in seven would share a shard with a related document.
    assert (same_topic_counts > 1).mean() > 0.75


def reference_bm25_scores(texts: list[str]) -> np.ndarray:
    """Return the BM25 score matrix, with one row per seed and one column per text."""
    terms, _, counts = build_postings(pa.array(texts))
    doc_freqs = np.bincount(terms, minlength=N_TERMS)
    idf = np.log1p((len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    index = Bm25Index(pa.array(texts), idf, counts.sum() / len(texts))
    return np.array([index.scores(seed) for seed in range(len(texts))])


def test_each_seed_is_packed_with_global_top_unused_neighbours(spark):
    rng = random.Random(0)
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [" ".join(rng.choices(letters, range(1, 27), k=15)) for _ in range(200)]
    df = make_documents_df(spark, enumerate(texts))
    pieces = pack_documents(df, queries.WORD_VOCABULARY, 2, 64, 4000).toPandas()

    scores = reference_bm25_scores(texts)
    unused = list(range(200))
    expected = []
    while unused:
        seed, *candidates = unused
        expected.append(
            [seed, *sorted(candidates, key=lambda doc: -scores[seed, doc])[:3]]
        )
        unused = [doc for doc in candidates if doc not in expected[-1]]
    actual = pieces.sort_values("offset").groupby("sequence_id")["doc_id"].agg(list)
    assert sorted(actual) == expected


@pytest.mark.parametrize("held_tokens", [0, 10**6])
def test_window_requeries_when_hits_are_exhausted(spark, monkeypatch, held_tokens):
    monkeypatch.setattr("formloom.llm.retrieval.MAX_HELD_TOKENS", held_tokens)
    monkeypatch.setattr("formloom.llm.retrieval.HITS_PER_SEARCH", 4)
    monkeypatch.setattr("formloom.llm.packing._MAX_SEEDS", 1)
    texts = [generate_text(20 + 7 * n % 40, n) for n in range(20)]
    df = make_documents_df(spark, enumerate(texts))
    pieces = pack_documents(df, queries.WORD_VOCABULARY, 2, 900).toPandas()

    scores = reference_bm25_scores(texts)
    n_tokens = np.array(
        [len(ids) for ids in tokenize_texts(dict(enumerate(texts))).values()]
    )
    expected = list(
        fill_windows(SimpleNamespace(scores=scores.__getitem__), n_tokens, 900)
    )
    full_window_pieces = pieces[pieces["sequence_id"] < pieces["sequence_id"].max()]
    actual = full_window_pieces.sort_values(["sequence_id", "offset"])[
        ["doc_id", "start", "length"]
    ]
    assert (
        len(actual) > 10
        and list(map(tuple, actual.to_numpy())) == expected[: len(actual)]
    )


def test_nearly_full_window_requeries_only_short_documents(spark, monkeypatch):
    monkeypatch.setattr("formloom.llm.retrieval.HITS_PER_SEARCH", 2)
    monkeypatch.setattr("formloom.llm.packing._MAX_SEEDS", 1)
    original_scores = retrieval._QueryIndex.scores
    times_scored = Counter()

    def spy_scores(query_index, tile):
        times_scored.update(tile["doc_id"].to_pylist())
        return original_scores(query_index, tile)

    monkeypatch.setattr(retrieval._QueryIndex, "scores", spy_scores)
    texts = [
        "a b c " * 300,
        *["a x " * 5] * 8,
        "a y " * 505,
        "a b c " * 3 + "b " * 1001,
    ]
    df = make_documents_df(spark, enumerate(texts))
    pieces = pack_documents(df, queries.WORD_VOCABULARY, 2, 1000).toPandas()

    first_window = pieces[pieces["sequence_id"] == 0].sort_values("offset")
    assert (
        list(first_window["doc_id"]) == [*range(9), 10]
        and list(first_window["length"]) == [901] + [11] * 9
    )
    # Document 9 is scored once for the first window and once as the seed of its own window.
    assert (times_scored[8], times_scored[9], times_scored[10]) == (4, 2, 1)


def make_random_index(
    n_docs: int, max_weight: float
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return a random 600-term index with every document duplicated, and its weight matrix."""
    rng = np.random.default_rng(0)
    shape = n_docs // 2, 600
    weights = rng.uniform(0, max_weight, shape) * (rng.random(shape) < 0.1)
    weights[0] = 0
    weights = np.vstack([weights, weights])
    docs, terms = weights.nonzero()
    posting_columns = retrieval.postings_to_columns(
        terms, docs, weights[docs, terms], n_docs
    )
    doc_columns = {
        "doc_id": np.arange(n_docs),
        "n_tokens": rng.integers(1, 100, n_docs),
    }
    return pa.record_batch(doc_columns | posting_columns), np.ceil(weights * 2**16)


@pytest.mark.parametrize("max_weight", [3, 300, 30_000])
def test_top_k_is_exact_across_score_magnitudes(max_weight):
    index, weights = make_random_index(1500, max_weight)
    docs = np.arange(1500)
    capacities = np.arange(300) % 110
    seeds = weights[:300] > 0
    unused = docs % 7 > 0
    terms = seeds.nonzero()[1], seeds.sum(axis=1)
    actual = retrieval._search_top_k(
        [index.take(docs[::-1])], docs, 21, terms, capacities, unused
    )

    hits = np.where(
        unused, (seeds @ weights.T).astype(np.int64) * 1500 + 1499 - docs, -1
    )
    fitting_hits = np.where(
        index["n_tokens"].to_numpy() <= capacities[:, None], hits, -1
    )
    assert (np.sort(actual) == np.sort(np.vstack([fitting_hits, hits]))[:, -21:]).all()


def test_length_filtered_search_matches_full_search():
    index, weights = make_random_index(1500, 3)
    index = index.set_column(1, "n_tokens", pa.array(index["n_tokens"].to_numpy() * 7))
    docs = np.arange(1500)
    seeds = weights[:300] > 0
    only_fitting = np.arange(300) % 3 > 0
    query_args = (
        (seeds.nonzero()[1], seeds.sum(axis=1)),
        np.arange(300) * 37 % 600,
        docs % 7 > 0,
    )
    all_hits = retrieval._search_top_k([index], docs, 21, *query_args)
    actual = retrieval._search_top_k([index], docs, 21, *query_args, only_fitting)
    assert (
        np.sort(actual)
        == np.sort(np.vstack([all_hits[:300], all_hits[300:][~only_fitting]]))
    ).all()


def test_index_assigns_term_ids_by_descending_frequency(spark, monkeypatch):
    terms = {}

    def capture_terms(index):
        terms.update(
            {x.doc_id: np.frombuffer(x.terms, "<i4").tolist() for x in index.collect()}
        )
        return CorpusSearch(index)

    monkeypatch.setattr("formloom.llm.packing.CorpusSearch", capture_terms)
    texts = ["fox red the", "red the", "the"]
    pack_documents(
        make_documents_df(spark, enumerate(texts)), queries.WORD_VOCABULARY, 2
    )
    assert terms == {0: [0, 1, 2], 1: [0, 1], 2: [0]}


def test_five_index_files_are_balanced_across_four_search_tasks(
    spark, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "16m"})
    partition_sizes = []
    original_conf = spark.conf.getAll

    def capture_partition_sizes(index):
        search = CorpusSearch(index)
        counts_df = (
            search._index.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        partition_sizes.extend(row["count"] for row in counts_df.collect())
        search.unused[:] = False
        return search

    monkeypatch.setattr("formloom.llm.packing.CorpusSearch", capture_partition_sizes)
    text_expr = (
        "array_join(transform(sequence(0, 300), n -> pmod(hash(id, n), 5000)), ' ')"
    )
    df = spark.range(0, 36_000, 1, 5).selectExpr("id AS doc_id", f"{text_expr} AS text")
    pack_documents(df, queries.WORD_VOCABULARY, 2)
    assert sum(partition_sizes) == 36_000 and max(partition_sizes) < 1.2 * 36_000 / 4
    assert spark.conf.getAll == original_conf


def test_materialized_index_has_balanced_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "6m"})
    df = spark.range(0, 350_000, 1, 1).selectExpr(
        "unhex(sha2(string(id), 512)) AS terms"
    )
    index = retrieval.materialize_index(df, str(tmp_path))
    partition_sizes = (
        index.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 350_000 / 3


def test_merging_hits_keeps_peak_memory_below_input_size(spark, monkeypatch):
    search = CorpusSearch(
        spark.range(40_000).selectExpr("id AS doc_id", "1000L AS n_tokens")
    )
    partition_hits = np.random.default_rng(0).integers(0, 1 << 40, (6, 1000, 171))
    monkeypatch.setattr(search, "_search_parts", lambda *_: list(partition_hits))
    tracemalloc.start()
    rankings = search.rankings(np.arange(500), np.full(500, 3096))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    top_hits = sorted(partition_hits[:, 0].ravel(), reverse=True)[:171]
    assert list(rankings[0][0][:171]) == [39_999 - hit % 40_000 for hit in top_hits]
    assert peak < partition_hits.nbytes


def test_searching_last_documents_keeps_peak_memory_below_hit_matrix_size(spark):
    index, weights = make_random_index(3000, 3)
    search = CorpusSearch(spark.createDataFrame(pa.table(index)))
    tracemalloc.start()
    rankings = search.rankings(np.arange(2048), np.full(2048, 50))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected = np.argsort(-((weights[:2048] > 0) @ weights.T), kind="stable")[:, :1024]
    assert (np.array([top_docs for _, top_docs in rankings]) == expected).all()
    assert peak < 2 * 2048 * 1024 * 8


def test_final_windows_are_packed_without_collecting_text(spark, monkeypatch):
    corpus = {n: generate_text(30, n) for n in range(50)}
    df = make_documents_df(spark, corpus.items())
    collected_columns = set()
    original_to_arrow = type(df).toArrow

    def spy_to_arrow(collected_df):
        collected_columns.update(collected_df.columns)
        return original_to_arrow(collected_df)

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    pieces = pack_documents(df, queries.WORD_VOCABULARY, 2, 997, 5000).toPandas()
    expected = {doc_id: len(ids) for doc_id, ids in tokenize_texts(corpus).items()}
    assert assert_contiguous_pieces(pieces, "doc_id", "start") == expected
    assert min(assert_contiguous_pieces(pieces, "sequence_id", "offset").values()) < 997
    assert "text" not in collected_columns


@pytest.mark.parametrize("copied", [generate_text(20, 0), "", None])
def test_heavy_duplication_does_not_skew_shards(spark, copied):
    rows = [(n, generate_text(20, n) if n % 3 else copied) for n in range(3000)]
    df = make_documents_df(spark, rows)
    pieces = pack_documents(df, queries.WORD_VOCABULARY, 2, 128, 80_000).toPandas()
    docs_per_shard = pieces.groupby(pieces["sequence_id"] // 2**32)["doc_id"].nunique()
    assert (
        docs_per_shard.sum() == 3000
        and docs_per_shard.max() < 2 * docs_per_shard.mean() < 500
    )


def test_postings_match_reference_term_counts():
    long_terms = " ".join("x" * n + "Y" + "x" * (30 - n) for n in range(31))
    texts = [
        *(x or "" for x in EDGE_CASE_TEXTS),
        "x" * 8,
        "x" * 9,
        long_terms,
        long_terms.lower(),
    ]
    texts += ["One, two-one.", *(generate_text(40, n % 2) for n in range(4))]
    expected = defaultdict(list)
    actual = defaultdict(list)
    for doc, text in enumerate(texts):
        terms = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
        for term, count in Counter(terms).items():
            expected[term].append((doc, count))
    for term, doc, count in zip(*build_postings(pa.array(texts))):
        actual[term].append((doc, count))
    assert sorted(actual.values()) == sorted(expected.values())


def test_scores_match_bm25_formula():
    texts = ["Red red, fox", "red hen", "", "blue fox fox fox den"]
    index = Bm25Index(pa.array(texts), np.full(N_TERMS, 2.0), mean_words=4)

    def score_term(count: int, n_words: int) -> float:
        return 2.0 * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * n_words / 4))

    expected = [
        score_term(2, 3) + score_term(1, 3),
        score_term(1, 2),
        0,
        score_term(3, 5),
    ]
    assert index.scores(0) == pytest.approx(expected)


def test_neighbour_is_split_only_when_none_fits():
    index = Bm25Index(pa.array(["a b", "a b", "a x", "y z"]), np.ones(N_TERMS), 2)
    pieces = list(fill_windows(index, np.array([4, 8, 3, 9]), 10))
    assert pieces == [(0, 0, 4), (2, 0, 3), (1, 0, 3), (1, 3, 5), (3, 0, 5), (3, 5, 4)]


def test_report_includes_checksum_of_each_piece(spark):
    expected = tokenize_texts(support.read_stored_texts())
    pieces = queries.packed_sequences(spark, get_data_dir("sf0.001")).toPandas()
    assert assert_contiguous_pieces(pieces, "doc_id", "start") == {
        k: len(v) for k, v in expected.items()
    }
    assert (
        max(assert_contiguous_pieces(pieces, "sequence_id", "offset").values()) == 4096
    )
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            expected[piece.doc_id][piece.start :][: piece.length]
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), queries.WORD_VOCABULARY, 2
        ).collect()
        == []
    )


def test_empty_documents_emit_only_end_token(spark):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, None), (2, "")]), queries.WORD_VOCABULARY, 7
    )
    assert support.collect_by_id(pieces_df, "doc_id", "ids", "offset") == {
        1: (b"\7\0\0\0", 0),
        2: (b"\7\0\0\0", 1),
    }


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        pack_documents(make_documents_df(spark, []), "byte_bpe_50k.json", 2)


def test_fast_paths_match_reference_tokenizer():
    rng = random.Random(0)
    alphabet = [
        *"aAJHIsSéÉßяЯΣİ漢1.,;:!?'<-",
        "\u030c",
        "\u0331",
        "\u0958",
        "</w>",
        "<|endoftext|>",
    ]
    words = ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(20_000)]
    words += [
        x.format(chr(codepoint))
        for codepoint in range(0x21, 0x500)
        for x in ("{}", "A{}.", "{}B?!")
    ]
    tokenizer = WordTokenizer(vocabulary_path(queries.WORD_VOCABULARY))
    expected = tokenize_texts(dict(enumerate(words)))
    assert tokenizer.ids(pa.array(words)).to_pylist() == [
        list(x[:-1]) for x in expected.values()
    ]


def test_full_cache_evicts_idle_words_and_returns_correct_ids():
    cache_misses = []

    def encode(words: list[str]) -> list[list[int]]:
        cache_misses.extend(words)
        return [list(word.encode()) for word in words]

    cache = WordTokenCache(encode, max_bytes=2000)
    for batch in [*range(20), 0]:
        words = ["common", *(f"w{batch}-{n}" for n in range(10))]
        assert cache.ids(pa.array(words)).to_pylist() == [
            list(word.encode()) for word in words
        ]
    assert (cache_misses.count("common"), cache_misses.count("w0-0")) == (1, 2)


def test_cached_vocabulary_is_evicted_after_idle_timeout(monkeypatch):
    monkeypatch.setattr("formloom.llm.vocabularies._IDLE_SECONDS", 0.3)
    load = cache_until_idle(list)
    cached = load("path")
    assert load("path") is cached
    time.sleep(1.5)
    assert load("path") is not cached
