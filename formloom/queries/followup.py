"""Longitudinal queries for the adult cohort: visits, infections, lab results and diaries."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.functions.cells import any_non_empty
from formloom.functions.dates import partial_date
from formloom.functions.values import (
    parse_iso_date,
    parse_plain_number,
    parse_bounded_integer,
)
from formloom.names import EVENT, RECORD
from formloom.operators import timelines, visits
from formloom.operators.joins import join_by_key
from formloom.operators.people import (
    STUDY_GROUP_FIELDS,
    VACCINE_FIELD,
    assign_study_groups,
)
from formloom.operators.symptoms import symptom_visits
from formloom.queries.study import AS_OF_YEAR, CURRENT_DT, SCHEDULE, SYMPTOMS, Study

# Maps each infection date prefix to the yes/no field indicating that the infection occurred.
_INFECTIONS = {"index": "infect_yn", "reinf": "reinf_yn"}


def analysis_visit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return study group, days since infection and symptom count per record and symptom visit."""
    export = Study(spark, data_dir).export()
    visit_symptoms = symptom_visits(
        export, SYMPTOMS, ["visit_dt"], visit_date=F.min(parse_iso_date("visit_dt"))
    )
    participants = assign_study_groups(
        export.filter(any_non_empty([*STUDY_GROUP_FIELDS, "index_dty"])),
        index_date=F.min(partial_date("index", AS_OF_YEAR)),
    )
    return join_by_key(
        visit_symptoms.filter("was_asked"), participants, [RECORD]
    ).select(
        RECORD,
        EVENT,
        "study_grp",
        "visit_date",
        "index_date",
        F.datediff("visit_date", "index_date").alias("days_since_index"),
        "n_symptoms",
    )


def monthly_infections_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count infected or reinfected participants per site and month, including zero-count months."""
    infections = visits.reported_months(
        Study(spark, data_dir).export(), _INFECTIONS, AS_OF_YEAR
    )
    return visits.monthly_curve(infections).withColumnRenamed("n_records", "n_infected")


def vaccination_before_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest vaccine dose before each infection and the months elapsed since it."""
    indicator_by_prefix = {**_INFECTIONS, "vacc": VACCINE_FIELD}
    reports = visits.reported_months(
        Study(spark, data_dir).export(), indicator_by_prefix, AS_OF_YEAR
    )
    return visits.doses_before_infections(reports, dose_report="vacc")


def visit_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attendance rate among participants due for each visit, by enrollment quarter."""
    release_date = datetime.datetime.strptime(CURRENT_DT, "%Y%m%d").date()
    return visits.retention(Study(spark, data_dir).export(), SCHEDULE, release_date)


def visit_window_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits over 30 days off schedule, which indicate protocol deviations or date typos."""
    return visits.window_deviations(Study(spark, data_dir).export(), SCHEDULE)


def carry_answers_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill vaccination status, illness status and weight across visits."""
    fields = [VACCINE_FIELD, "ongoing_yn", "weight_kg"]
    return visits.carry_forward(Study(spark, data_dir).export(), fields, SCHEDULE)


def time_to_symptom_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier share still ill, by study group and visits since first report."""
    spells = visits.illness_spells(
        Study(spark, data_dir).export(), "ongoing_yn", SCHEDULE
    )
    survival_curve = visits.kaplan_meier(spells, "study_grp", "visits_elapsed")
    return survival_curve.withColumnRenamed("survival", "still_ill")


def latest_lab_at_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each visit to the latest result of each lab test, with a 90-day lookback."""
    export = Study(spark, data_dir).export()
    visit_dates = (
        export.filter("visit_dt <> ''")
        .groupBy(RECORD, EVENT)
        .agg(F.min(parse_iso_date("visit_dt")).alias("visit_date"))
    )
    lab_results = export.filter("lab_test <> ''").select(
        RECORD,
        F.col("lab_test").alias("test"),
        parse_iso_date("lab_dt").alias("result_date"),
        parse_plain_number("lab_value").alias("value"),
    )
    latest_labs = timelines.latest_results(
        visit_dates.dropna(), lab_results.dropna(), max_age_days=90
    )
    return latest_labs.withColumnsRenamed(
        {"test": "lab_test", "result_date": "lab_date", "value": "lab_value"}
    )


def diary_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each participant's runs of consecutive diary days with a severity of at least 6."""
    entries = (
        Study(spark, data_dir)
        .export()
        .select(
            RECORD,
            parse_iso_date("diary_dt").alias("day"),
            parse_bounded_integer("severity", 0, 10).alias("severity"),
        )
    )
    return timelines.severe_episodes(entries, threshold=6)
