"""Descriptive statistics for the adult cohort, counting each record once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.functions.recodes import binarize
from formloom.functions.values import parse_plain_number, parse_bounded_integer
from formloom.names import BASELINE, RECORD, REFUSED
from formloom.operators.geography import add_region
from formloom.operators.joins import join_by_key
from formloom.operators.people import (
    STUDY_GROUP_FIELDS,
    VACCINE_FIELD,
    filter_answered_rows,
    max_answer,
    assign_study_groups,
    aggregate_by_record,
)
from formloom.operators.symptoms import prevalence_by_group
from formloom.operators.tables import create_local_table
from formloom.plans.cohorts import PEDIATRIC
from formloom.queries.study import SYMPTOMS, Study

_LAB_QUANTILES = {"p025": 0.025, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p975": 0.975}
# Answer codes for unsure, blinded in a trial, and refused.
_VACCINE_UNKNOWN = ("9", "10", REFUSED)


def baseline_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize record count, age, sex and smoking by study group, with an 'Overall' row."""
    fields = [*STUDY_GROUP_FIELDS, "age_years", "biosex", "never_smoked"]
    participants = assign_study_groups(
        filter_answered_rows(Study(spark, data_dir).export(), fields),
        age=parse_bounded_integer(max_answer("age_years"), 18, 110),
        sex=max_answer("biosex"),
        never_smoked=max_answer("never_smoked"),
    )
    groups = F.array(F.coalesce("study_grp", F.lit("Unknown")), F.lit("Overall"))
    overall_placeholder = create_local_table(spark, [("Overall",)], "study_grp string")
    # The exact median is cheap: it stores one counter per distinct age, so fewer than 100.
    return (
        participants.withColumn("study_grp", F.explode(groups))
        .unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("study_grp")
        .agg(
            F.count(RECORD).alias("n_records"),
            F.count("age").alias("n_age"),
            F.avg("age").alias("age_mean"),
            F.stddev_samp("age").alias("age_sd"),
            F.median("age").alias("age_median"),
            F.count_if(F.col("sex") == "1").alias("n_female"),
            F.count_if(F.col("never_smoked").isin("0", "1")).alias("n_smoking_known"),
            F.count_if(F.col("never_smoked") == "0").alias("n_ever_smoked"),
        )
    )


def vaccination_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline vaccination coverage per Census division among those with a known status."""
    study = Study(spark, data_dir)
    vaccinated = binarize(max_answer(VACCINE_FIELD, BASELINE), ["1"], _VACCINE_UNKNOWN)
    answers = filter_answered_rows(study.export(), ["zip_code", VACCINE_FIELD])
    participants = aggregate_by_record(answers, ["zip_code"], vaccinated=vaccinated)
    return (
        add_region(participants, "zip_code", study.table("zip_lookup"))
        .groupBy("region")
        .agg(
            F.count("*").alias("n_records"),
            F.count("vaccinated").alias("n_answered"),
            F.count_if(F.col("vaccinated") == 1).alias("n_vaccinated"),
        )
        .withColumn("coverage", F.try_divide("n_vaccinated", "n_answered"))
    )


def symptom_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each symptom by study group and event."""
    return prevalence_by_group(Study(spark, data_dir).export(), SYMPTOMS)


def children_with_caregivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each child with their caregiver's study group and number of enrolled siblings."""
    study = Study(spark, data_dir)
    join_key = "caregiver_record_id"
    children = aggregate_by_record(study.export(PEDIATRIC), ["infect_yn", join_key])
    adults = assign_study_groups(
        filter_answered_rows(study.export(), STUDY_GROUP_FIELDS)
    )
    adults = adults.withColumnRenamed(RECORD, join_key)
    families = (
        children.groupBy(join_key)
        .agg((F.count("*") - 1).alias("n_siblings"))
        .join(adults, join_key)
    )
    return join_by_key(children, families, [join_key]).select(
        *children.columns,
        F.col("n_siblings").isNotNull().alias("caregiver_found"),
        "study_grp",
        "n_siblings",
    )


def study_group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count study group transitions, additions and removals between the two adult releases."""
    study = Study(spark, data_dir)
    fields = [*STUDY_GROUP_FIELDS, VACCINE_FIELD]
    vaccine = max_answer(VACCINE_FIELD, BASELINE)
    old_groups, new_groups = (
        assign_study_groups(filter_answered_rows(export, fields), vaccine=vaccine)
        .fillna("Unknown", "study_grp")
        .toDF(RECORD, f"{prefix}_group", f"{prefix}_vaccine")
        for prefix, export in (("old", study.prior_export()), ("new", study.export()))
    )
    in_both_releases = (F.col("old_group") != "Absent") & (
        F.col("new_group") != "Absent"
    )
    vaccine_changed = in_both_releases & ~F.col("old_vaccine").eqNullSafe(
        F.col("new_vaccine")
    )
    return (
        old_groups.join(new_groups, RECORD, "full")
        .fillna("Absent", ["old_group", "new_group"])
        .groupBy("old_group", "new_group")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(vaccine_changed).alias("n_vaccine_changed"),
        )
    )


def approx_lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the central 95% range and quartiles of each lab test by infection status."""
    export = Study(spark, data_dir).export()
    lab_results = export.select(
        RECORD, "lab_test", parse_plain_number("lab_value").alias("value")
    ).filter("lab_test <> '' AND value BETWEEN 0 AND 900")
    participants = aggregate_by_record(export.filter("infect_yn <> ''"), ["infect_yn"])
    quantiles = F.percentile_approx("value", list(_LAB_QUANTILES.values()))
    return (
        join_by_key(
            lab_results,
            participants.filter("infect_yn IN ('0', '1')"),
            [RECORD],
            "inner",
        )
        .groupBy("lab_test", "infect_yn")
        .agg(
            F.count("*").alias("n_results"),
            *(quantiles[i].alias(name) for i, name in enumerate(_LAB_QUANTILES)),
        )
    )
