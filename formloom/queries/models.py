"""Models of ongoing illness and quality of life, matched controls, and multiple imputation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.functions.cells import any_code_bitmask, any_non_empty
from formloom.functions.recodes import site_code
from formloom.functions.values import parse_bounded_integer
from formloom.models.batches import COPY
from formloom.models.clustering import fit_centers, nearest_center
from formloom.models.imputation import (
    get_imputable_variables,
    impute_answers,
    pool_means,
)
from formloom.models.logistic import fit_logistic
from formloom.models.matching import match_by_age
from formloom.models.trends import fit_trends
from formloom.names import EVENT, RECORD
from formloom.operators.people import max_answer, aggregate_by_record
from formloom.operators.symptoms import symptom_visits
from formloom.operators.tables import create_local_table
from formloom.operators.visits import scale_scores
from formloom.plans.dictionary import exported_fields
from formloom.queries.study import SCHEDULE, SYMPTOMS, Study

_RISK_FACTORS = (
    "infect_yn",
    "biosex",
    "hx_asthma",
    "hx_diabetes",
    "hx_heart",
    "hx_kidney",
    "hx_immune",
)
# Core forms given to all participants. End of study is excluded, as it may not be due yet.
_ENTRY_FORMS = ("enrollment", "demographics", "medical_history")
_QUALITY_OF_LIFE = tuple(f"qol_q{number}" for number in range(1, 9))
_REHABILITATION_MEASURES = [
    "fatigue_score",
    "walk_metres",
    "back_at_work",
    "n_sessions",
]


def _reported_illness() -> Column:
    """Aggregate to 1 if any row reports ongoing illness, else 0 if any answers no, else null."""
    answer = F.col("ongoing_yn")
    return F.max(F.when(answer == "1", 1).when(answer == "0", 0))


def _reported_visits(study: Study) -> DataFrame:
    return symptom_visits(
        study.export(), SYMPTOMS, ["ongoing_yn"], reported=_reported_illness()
    )


def fit_ongoing_illness_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit adjusted odds ratios of ever reporting ongoing illness for infection, sex and history."""
    participants_df = aggregate_by_record(
        Study(spark, data_dir).export(),
        risks=any_code_bitmask(_RISK_FACTORS, ["1"]),
        reported=_reported_illness(),
    )
    rows = []
    if model := fit_logistic(participants_df, "risks", len(_RISK_FACTORS), "reported"):
        odds_ratios = map(math.exp, model.coefficients)
        rows = zip(
            ("intercept", *_RISK_FACTORS), odds_ratios, model.support, strict=True
        )
    return create_local_table(
        spark, rows, "term string, odds_ratio double, n_records bigint"
    )


def score_ongoing_illness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of ongoing illness per symptom visit, training on labeled visits.

    If all labels are equal, every visit gets that label. With no labels, the probability is 0.5.
    """
    visits_df = _reported_visits(Study(spark, data_dir)).filter("was_asked")
    if model := fit_logistic(
        visits_df, "present", len(SYMPTOMS), "reported", ridge=0.1
    ):
        probability = model.probability("present")
    else:
        probability = F.coalesce(
            visits_df.select(F.avg("reported")).scalar(), F.lit(0.5)
        )
    return visits_df.select(
        RECORD, EVENT, "n_symptoms", "reported", probability.alias("probability")
    )


def cluster_symptom_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visits with ongoing illness into four symptom profiles, numbered mildest first."""
    illness_df = _reported_visits(Study(spark, data_dir)).filter("reported = 1")
    cluster = nearest_center(
        "present", fit_centers(illness_df, "present", len(SYMPTOMS), k=4)
    )
    return illness_df.select(RECORD, EVENT, "n_symptoms", cluster.alias("cluster_no"))


def impute_missing_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five imputations of each participant's core answers and quality-of-life visits."""
    study = Study(spark, data_dir)
    fields = exported_fields(study.fields(), study.export().columns)
    return impute_answers(
        study.export(),
        per_person=get_imputable_variables(
            [field for field in fields if field.form in _ENTRY_FORMS]
        ),
        per_visit=get_imputable_variables(
            [field for field in fields if field.form == "quality_of_life"]
        ),
    )


def pool_imputed_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each measure's mean and standard error across imputations, by study group and event."""
    group_cols = ["study_grp", EVENT]
    visits_df = Study(spark, data_dir).table("imputed_visits")
    long_df = visits_df.unpivot(
        [*group_cols, COPY], _REHABILITATION_MEASURES, "measure", "value"
    )
    return pool_means(long_df, [*group_cols, "measure"], "value").drop(
        "missing_information"
    )


def match_uninfected_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match infected adults to uninfected controls by site, sex and age (within five years)."""
    export_df = Study(spark, data_dir).export()
    answered_df = export_df.filter(any_non_empty(["infect_yn", "biosex", "age_years"]))
    age = parse_bounded_integer(max_answer("age_years"), 18, 110)
    participants_df = (
        aggregate_by_record(answered_df, ["biosex", "infect_yn"], age=age)
        .filter(
            "infect_yn IN ('0', '1') AND biosex IN ('0', '1', '2') AND age IS NOT NULL"
        )
        .select(RECORD, site_code().alias("site"), "biosex", "infect_yn", "age")
        .withColumn("is_case", F.col("infect_yn") == "1")
    )
    return match_by_age(participants_df, ["site", "biosex"], max_gap=5).drop("is_case")


def fit_quality_of_life_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the per-visit trend in quality of life for infected and uninfected participants.

    A visit is included if at least half of the eight questions are answered.
    """
    export_df = Study(spark, data_dir).export()
    scores_df = scale_scores(
        export_df, _QUALITY_OF_LIFE, n_points=5, min_items=4, schedule=SCHEDULE
    )
    groups_df = aggregate_by_record(
        export_df.filter(any_non_empty(["infect_yn"])), ["infect_yn"]
    )
    trends_df = fit_trends(
        scores_df, groups_df.filter("infect_yn IN ('0', '1')"), "visit_no", "score"
    )
    return trends_df.withColumnRenamed("n_observations", "n_visits")
