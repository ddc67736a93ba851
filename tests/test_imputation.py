"""Tests for multiple imputation, evaluated against masked ground-truth values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from formloom.models.imputation import (
    Variable,
    get_imputable_variables,
    impute_answers,
    pool_means,
)
from formloom.names import BASELINE, EVENT, RECORD
from formloom.operators.tables import create_local_table
from formloom.plans.dictionary import Field
from formloom.queries.models import impute_missing_answers
from formloom.queries.study import Study
from tests.support import assert_rows, collect_multiset, make_export, make_row

N_PARTICIPANTS = 2000
PARTICIPANT_VARIABLES = [
    Variable("senior", ("0", "1")),
    Variable("age", lowest=18, highest=110, is_whole=True),
    Variable("never_answered", ("0", "1")),
]
VISIT_VARIABLES = [Variable(name, ("1", "2", "3")) for name in ("q1", "q2")]
MISSING_VALUES = (None, "", "-88", "NA", "999", "40.5")


@pytest.fixture(scope="module")
def truth() -> pd.DataFrame:
    """Return ground truth where age is missing far more often for seniors, biasing observed ages."""
    rng = np.random.default_rng(4)
    senior = rng.random(N_PARTICIPANTS) < 0.5
    mood = rng.normal(size=N_PARTICIPANTS)
    q1, q2 = (np.digitize(rng.normal(mood, 0.3), [-0.5, 0.5]) + 1 for _ in range(2))
    participants = {
        "senior": senior.astype(int).astype(str),
        "age": np.round(rng.normal(45 + 30 * senior, 6)).astype(int),
        "q1": q1.astype(str),
        "q2": q2.astype(str),
        "hides_age": rng.random(N_PARTICIPANTS) < np.where(senior, 0.5, 0.05),
        "hides_q2": rng.random(N_PARTICIPANTS) < 0.25,
    }
    return pd.DataFrame(participants, index=[f"{i:04d}" for i in range(N_PARTICIPANTS)])


@pytest.fixture(scope="module")
def export(spark, truth):
    rows = []
    for i, participant in enumerate(truth.itertuples()):
        missing_value = MISSING_VALUES[i % len(MISSING_VALUES)]
        age = missing_value if participant.hides_age else str(participant.age)
        rows += [
            make_row(
                participant.Index, "enrollment", senior=participant.senior, age=age
            ),
            make_row(
                participant.Index,
                q1=participant.q1,
                q2=missing_value if participant.hides_q2 else participant.q2,
            ),
        ]
    rows += [make_row(record_id, "later", q1="2") for record_id in truth.index[:50]]
    return make_export(spark, rows + rows[::7], ["never_answered"])


@pytest.fixture(scope="module")
def completed(export):
    return impute_answers(export, PARTICIPANT_VARIABLES, VISIT_VARIABLES)


@pytest.fixture(scope="module")
def copies(completed, truth) -> pd.DataFrame:
    return completed.toPandas().join(truth, on=RECORD, rsuffix="_true")


def test_each_imputation_is_complete_and_preserves_observed_values(copies):
    assert dict(copies.imputation_no.value_counts()) == dict.fromkeys(
        range(1, 6), N_PARTICIPANTS + 50
    )
    assert (
        copies.q2.isin(["1", "2", "3"]).all() and copies.age.isin(range(18, 111)).all()
    )
    assert copies.never_answered.isna().all()
    baseline = copies[copies[EVENT] == BASELINE]
    for name in ("age", "q2"):
        is_masked = baseline[f"hides_{name}"]
        assert (baseline[name] == baseline[f"{name}_true"])[~is_masked].all()
        assert (baseline.imputed_fields.str.contains(name) == is_masked).all()


def test_participant_age_is_constant_within_and_varies_across_imputations(copies):
    assert copies.groupby([RECORD, "imputation_no"]).age.nunique().max() == 1
    assert copies[copies.hides_age].groupby(RECORD).age.nunique().min() > 1


def test_imputed_values_preserve_associations_between_variables(copies, truth):
    imputed_df = copies[copies.hides_q2 & (copies[EVENT] == BASELINE)]
    assert (imputed_df.q1 == imputed_df.q2).mean() == pytest.approx(
        (truth.q1 == truth.q2).mean(), abs=0.06
    )
    seniors = copies[copies.hides_age & (copies.senior == "1")]
    assert seniors.age.mean() == pytest.approx(75, abs=1)
    assert seniors.age.std() == pytest.approx(6, abs=0.7)


def test_pooling_corrects_nonresponse_bias(completed, truth):
    assert truth.age[~truth.hides_age].mean() < truth.age.mean() - 3
    pooled = pool_means(completed.where(f"{EVENT} = '{BASELINE}'"), [], "age").first()
    assert pooled.pooled_mean == pytest.approx(truth.age.mean(), abs=pooled.std_error)
    assert 0 < pooled.missing_information < 1


def test_imputation_is_independent_of_partitioning(export, completed):
    assert collect_multiset(
        impute_answers(export.repartition(7), PARTICIPANT_VARIABLES, VISIT_VARIABLES)
    ) == collect_multiset(completed)


def test_pooling_follows_rubins_rules(spark):
    rows = [
        (1, 1.0),
        (1, 3.0),
        (2, 3.0),
        (2, 5.0),
        (2, np.nan),
        (2, -np.inf),
        (3, 9.0),
        (3, None),
    ]
    pooled = pool_means(
        create_local_table(spark, rows, "imputation_no int, x double"), [], "x"
    ).first()
    within_var, between_var = 1.0, (1 + 1 / 2) * 2.0
    assert pooled == (
        2,
        4,
        3.0,
        (within_var + between_var) ** 0.5,
        between_var / (within_var + between_var),
    )


def test_only_categorical_and_numeric_fields_without_branching_logic_are_imputable():
    fields = [
        Field("a", type="radio", choices="1, Yes | -88, Refused"),
        Field("b", validation="integer", minimum="1", maximum="many"),
        Field("follow_up", type="yesno", branching_logic="[a] = '1'"),
        Field("free_text", type="text"),
    ]
    assert get_imputable_variables(fields) == [
        Variable("a", ("1",)),
        Variable("b", lowest=1, is_whole=True),
    ]


def test_empty_export_yields_no_imputations(export):
    assert impute_answers(
        export.where("false"), PARTICIPANT_VARIABLES, VISIT_VARIABLES
    ).isEmpty()


def test_imputation_without_variables_keeps_all_records(export):
    assert impute_answers(export, [], [], copies=2).count() == 2 * N_PARTICIPANTS


def test_missing_baseline_visit_is_added_and_flagged(spark):
    rows = [
        make_row("came", "enrollment"),
        make_row("came"),
        make_row("missed", "enrollment"),
    ]
    imputed_df = impute_answers(make_export(spark, rows), [], [], copies=1)
    assert_rows(
        imputed_df, [("came", False), ("missed", True)], RECORD, "is_added_visit"
    )


def test_imputation_query_returns_all_records_without_nulls(spark, rough_tables):
    imputed_df = impute_missing_answers(spark, rough_tables).toPandas()
    record_ids = {
        record_id
        for (record_id,) in collect_multiset(
            Study(spark, rough_tables).export(), RECORD
        )
    }
    assert set(imputed_df[RECORD]) == record_ids and imputed_df.notna().all(axis=None)
    assert not imputed_df.duplicated(["imputation_no", RECORD, EVENT]).any()
