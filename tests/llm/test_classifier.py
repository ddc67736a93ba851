"""Test the quality classifier on held-out labels and its components against reference results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formloom.llm import classifier, queries
from formloom.llm.classifier import fit_quality_classifier
from formloom.llm.network import fit_network, fit_temperature
from formloom.llm.words import word_buckets
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import get_data_dir


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    scores = collect_by_id(
        queries.quality_scores(spark, get_data_dir("sf0.1")),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    labeled_rows = [
        (*scores[x["doc_id"]], x["quality"])
        for x in support.read_stored_rows("labels", "sf0.1")
    ]
    _, y_score, y_pred, y_true = np.array([row for row in labeled_rows if row[0]]).T
    assert len(scores) == 10_000 and (y_pred == (y_score >= 0.3)).all()
    assert (y_pred == y_true).mean() > 0.99
    assert ((y_score - y_true) ** 2).mean() < y_true.var() / 10
    assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.02)


def test_scores_ignore_held_out_labels_other_columns_and_partitioning(spark):
    docs_df, labels_df = (
        queries.read_table(spark, get_data_dir("sf0.001"), x)
        for x in ("documents", "labels")
    )
    flipped = F.when(queries.is_held_out("doc_id"), 1 - labels_df.quality).otherwise(
        labels_df.quality
    )
    altered_inputs = docs_df.select("doc_id", "text").repartition(
        3
    ), labels_df.withColumn("quality", flipped)
    scores = [
        collect_by_id(queries.score_quality(*x), "doc_id", "score")
        for x in ((docs_df, labels_df), altered_inputs)
    ]
    assert scores[0] == scores[1]


def test_edge_case_rows_are_scored_on_full_text(spark):
    def generate_junk_text(n_words: int, seed: int) -> str:
        return generate_text(n_words, seed).upper().replace(" ", "!! ")

    rows = [
        (n, (generate_text if n % 2 else generate_junk_text)(20 * n + 20, n))
        for n in range(80)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, f"{generate_text(2000, 0)} {generate_junk_text(60_000, 1)}"),
    ]
    rows += [(None, rows[1][1]), rows[1]]
    label_rows = [
        *((n, n % 2) for n in range(60)),
        (2, 1),
        (3, 1),
        (4, None),
        (None, 1),
        (5, 7),
        (999, 0),
    ]
    docs_df = make_documents_df(spark, rows)
    scored_df = fit_quality_classifier(
        docs_df, labels(spark, label_rows), max_examples=50
    ).score(docs_df)
    assert scored_df.columns == docs_df.columns
    score_rows = scored_df.select("doc_id", "score").collect()
    scores = dict(score_rows)
    assert len(score_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in score_rows
    )
    assert all((scores[n] > 0.5) == n % 2 for n in range(60, 80))
    assert (
        scores[100] == scores[101] and scores[None] == scores[1] and scores[200] < 0.3
    )


def test_scores_default_to_one_half_without_labels(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_quality_classifier(empty_df, labels(spark, []))
    assert model.score(empty_df).collect() == []
    assert collect_by_id(
        model.score(make_documents_df(spark, [(1, "a b"), (2, None)])),
        "doc_id",
        "score",
    ) == {
        1: (0.5,),
        2: (0.5,),
    }


def test_context_vector_sums_neighbour_index_vectors(spark):
    context_vectors = classifier.fit_context_vectors(
        make_documents_df(spark, enumerate(["a b c", "a b", "c"]))
    )
    a, b, c = word_buckets(pa.array(["a", "b", "c"]), classifier.N_BUCKETS)
    index_vectors = classifier.index_vectors()
    expected = 2 * index_vectors[a][::-1] + index_vectors[c]
    assert context_vectors[b] == pytest.approx(expected / np.linalg.norm(expected))


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(2000, 2))
    y_true = (features.prod(axis=1) > 0).astype(float)
    network = fit_network(features[:1500], y_true[:1500])
    assert (
        (network.probabilities(features[1500:]) > 0.5) == y_true[1500:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    y_true = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, y_true) == pytest.approx(3, rel=0.06)
