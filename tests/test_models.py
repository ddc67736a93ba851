"""Tests that fitted models satisfy their optimality conditions, computed from row-level data."""

from __future__ import annotations

import numpy as np
import pytest

from formloom.models import clustering, logistic, patterns
from formloom.names import RECORD
from formloom.operators.symptoms import prevalence_by_group, symptom_visits
from formloom.queries import models
from formloom.queries.study import SYMPTOMS
from tests.support import assert_rows, make_export, make_row, write_study_tables

RISK_FACTORS = (
    "infect_yn",
    "biosex",
    "hx_asthma",
    "hx_diabetes",
    "hx_heart",
    "hx_kidney",
    "hx_immune",
)
COLUMNS = (*RISK_FACTORS, *SYMPTOMS, "ongoing_yn")
NOT_YES = ("0", "0", "", None, "98", "1.0", " 1")


@pytest.fixture(params=["few patterns", "many patterns"])
def held_or_stored(request, monkeypatch):
    if request.param == "many patterns":
        monkeypatch.setattr(patterns, "MAX_HELD_CELLS", 0)


def make_answer_rows(feature_names, features, outcomes) -> list[dict]:
    """Build a feature row and an outcome row for each record, then duplicate every tenth row."""
    rows = []
    for i, (vector, outcome) in enumerate(zip(features, outcomes, strict=True)):
        unset_value = NOT_YES[i % len(NOT_YES)]
        values = {
            name: "1" if is_set else unset_value
            for name, is_set in zip(feature_names, vector, strict=True)
        }
        values[feature_names[0]] = values[feature_names[0]] or "0"
        rows += [
            make_row(f"{i:04d}", **values),
            make_row(f"{i:04d}", ongoing_yn=outcome),
        ]
    return rows + rows[::10]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def log_loss(probabilities: np.ndarray, outcomes: np.ndarray) -> float:
    return -np.log(np.where(outcomes, probabilities, 1 - probabilities)).mean()


@pytest.mark.usefixtures("held_or_stored")
def test_odds_ratios_minimize_penalized_loss(spark, tmp_path):
    rng = np.random.default_rng(1)
    features = rng.random((500, 7)) < [0.6, 0.5, 0.2, 0.2, 0.1, 0.02, 0]
    is_ill = rng.random(500) < sigmoid(features @ [1.5, 0.4, 0, -1, 0.5, 9, 0] - 1)
    rows = make_answer_rows(RISK_FACTORS, features, np.where(is_ill, "1", "0").tolist())
    rows.append(make_row("never reported", infect_yn="1", ongoing_yn="-88"))
    estimates = models.fit_ongoing_illness_odds(
        spark, write_study_tables(spark, tmp_path, rows)
    ).toPandas()

    design_matrix = np.column_stack([np.ones(500), features])
    beta = np.log(estimates.odds_ratio.to_numpy())
    gradient = design_matrix.T @ (sigmoid(design_matrix @ beta) - is_ill) + np.append(
        0, beta[1:]
    )
    assert list(estimates.term) == ["intercept", *RISK_FACTORS]
    assert list(estimates.n_records) == list(design_matrix.sum(axis=0))
    assert np.abs(gradient).max() < 1e-3


def test_illness_score_predicts_held_out_outcomes(spark, tmp_path):
    rng = np.random.default_rng(2)
    features = rng.random((3000, 12)) < 0.3
    true_probabilities = sigmoid(features @ np.linspace(-0.5, 1.5, 12) - 2)
    is_ill = rng.random(3000) < true_probabilities
    outcomes = [*np.where(is_ill[:2000], "1", "0").tolist(), *[None] * 1000]
    data_dir = write_study_tables(
        spark, tmp_path, make_answer_rows(SYMPTOMS, features, outcomes)
    )
    scored_df = models.score_ongoing_illness(spark, data_dir).orderBy(RECORD).toPandas()

    probabilities = scored_df.probability.to_numpy()
    assert list(scored_df.n_symptoms) == list(features.sum(axis=1))
    assert (
        list(scored_df.reported[:2000]) == list(is_ill[:2000])
        and scored_df.reported[2000:].isna().all()
    )
    assert probabilities[:2000].mean() == pytest.approx(is_ill[:2000].mean())
    assert (
        log_loss(probabilities[2000:], is_ill[2000:])
        < log_loss(true_probabilities[2000:], is_ill[2000:]) + 0.015
    )


@pytest.mark.parametrize(("report", "chance"), [("1", 1.0), ("0", 0.0), ("98", 0.5)])
def test_missing_outcome_class_yields_no_model_and_fallback_score(
    spark, tmp_path, report, chance
):
    data_dir = write_study_tables(
        spark, tmp_path, [make_row("a", sym_fog="2", ongoing_yn=report)], COLUMNS
    )
    assert models.fit_ongoing_illness_odds(spark, data_dir).isEmpty()
    assert_rows(
        models.score_ongoing_illness(spark, data_dir), [(chance,)], "probability"
    )


@pytest.mark.usefixtures("held_or_stored")
def test_clustering_converges_with_inertia_no_worse_than_ground_truth(spark, tmp_path):
    rng = np.random.default_rng(3)
    true_labels = rng.choice(4, 600, p=[0.55, 0.25, 0.15, 0.05])
    profiles = np.array(
        [[0] * 12, [1] * 4 + [0] * 8, [0] * 5 + [1] * 7, [1] * 12], bool
    )
    features = profiles[true_labels] ^ (rng.random((600, 12)) < 0.1)
    rows = [
        *make_answer_rows(SYMPTOMS, features, "1" * 600),
        make_row("well", sym_fog="1", ongoing_yn="0"),
    ]
    clustered_df = models.cluster_symptom_profiles(
        spark, write_study_tables(spark, tmp_path, rows)
    )
    predicted_labels = clustered_df.orderBy(RECORD).toPandas().cluster_no.to_numpy() - 1

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centers = np.array(
            [features[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((features[:, None] - centers) ** 2).sum(axis=2)

    mean_symptom_counts = [
        features[predicted_labels == label].sum(axis=1).mean() for label in range(4)
    ]
    assert mean_symptom_counts == sorted(mean_symptom_counts)
    assert (
        compute_squared_distances(predicted_labels).argmin(axis=1) == predicted_labels
    ).all()
    assert (
        compute_squared_distances(predicted_labels).min(axis=1).sum()
        <= compute_squared_distances(true_labels)[range(600), true_labels].sum()
    )


@pytest.mark.parametrize("n_patterns", [0, 2])
def test_cluster_count_does_not_exceed_distinct_patterns(spark, tmp_path, n_patterns):
    rows = [
        make_row(str(n), ongoing_yn="1", sym_fog=str(n // 2))
        for n in range(2 * n_patterns)
    ]
    clustered_df = models.cluster_symptom_profiles(
        spark, write_study_tables(spark, tmp_path, rows, COLUMNS)
    )
    assert_rows(
        clustered_df,
        [(n, n + 1) for n in range(n_patterns)] * 2,
        "n_symptoms",
        "cluster_no",
    )


def test_local_and_distributed_fits_match_with_70_symptoms(spark, monkeypatch):
    rng = np.random.default_rng(5)
    symptom_names = [f"s{n}" for n in range(70)]
    true_labels = np.arange(200) % 2
    features = rng.random((200, 70)) < np.where(true_labels, 0.8, 0.1)[:, None]
    export = make_export(
        spark,
        make_answer_rows(symptom_names, features, "0" * 200),
        ["infect_yn", "acute_yn"],
    )
    visits = symptom_visits(export, symptom_names).selectExpr(
        "*", "bit_get(present[1], 6) AS last"
    )
    assert_rows(visits, [(n,) for n in features.sum(axis=1)], "n_symptoms")
    assert_rows(
        prevalence_by_group(export, symptom_names),
        zip(symptom_names, features.sum(axis=0)),
        "symptom",
        "n_yes",
    )

    def fit_models() -> tuple:
        model = logistic.fit_logistic(visits, "present", 70, "last")
        return model.coefficients, clustering.fit_centers(visits, "present", 70, k=2)

    coefficients, centers = fit_models()
    assert np.argmax(coefficients) == 70
    assert centers == pytest.approx(
        np.array([features[true_labels == n].mean(axis=0) for n in (0, 1)])
    )
    monkeypatch.setattr(patterns, "MAX_HELD_CELLS", 0)
    assert fit_models() == (
        pytest.approx(coefficients, abs=1e-9),
        pytest.approx(centers),
    )
