"""Cleaning queries for the adult export: recoding, free-text date parsing and region lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.functions.cells import any_non_empty
from formloom.functions.dates import MONTH_SUFFIX, YEAR_SUFFIX, clean_month, clean_year
from formloom.names import ID_COLUMNS
from formloom.operators.cleaning import (
    add_partial_dates,
    binarize_columns,
    flip_columns,
)
from formloom.operators.geography import OTHER_REGION, add_region, zip_index
from formloom.operators.symptoms import MISSING_CODES, PRESENT_CODES
from formloom.operators.tables import melt
from formloom.queries.study import AS_OF_YEAR, DATE_PREFIXES, SYMPTOMS, Study


def binarize_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode symptoms to 1 if mild or severe, null if unanswered, unsure or refused, else 0."""
    answers = Study(spark, data_dir).export().select(*ID_COLUMNS, *SYMPTOMS)
    return binarize_columns(answers, SYMPTOMS, yes=PRESENT_CODES, missing=MISSING_CODES)


def flip_reverse_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invert reverse-coded yes/no answers so that 1 always indicates the risk factor."""
    risk_columns = {
        "never_smoked": "ever_smoked",
        "employed_yn": "not_employed",
        "rested_yn": "not_rested",
    }
    return flip_columns(Study(spark, data_dir).export(), risk_columns).select(
        *ID_COLUMNS, *risk_columns.values()
    )


def _date_parts(study: Study, suffix: str) -> DataFrame:
    columns = [prefix + suffix for prefix in DATE_PREFIXES]
    return melt(study.export(), ID_COLUMNS, columns, value_as="raw_text")


def clean_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free-text year with its parsed four-digit study year, or null if invalid."""
    years = _date_parts(Study(spark, data_dir), YEAR_SUFFIX)
    return years.withColumn("clean_year", clean_year("raw_text", AS_OF_YEAR))


def clean_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free-text month with its parsed month number, or null if invalid."""
    months = _date_parts(Study(spark, data_dir), MONTH_SUFFIX)
    return months.withColumn("clean_month", clean_month("raw_text"))


def partial_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build infection, dose and medication dates from their year and month columns."""
    with_dates = add_partial_dates(
        Study(spark, data_dir).export(), DATE_PREFIXES, AS_OF_YEAR
    )
    return with_dates.select(
        *ID_COLUMNS, *(f"{prefix}_date" for prefix in DATE_PREFIXES)
    )


def build_zip_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ZIP code and three-character prefix to its states and Census division."""
    return zip_index(Study(spark, data_dir).table("zip_lookup"))


def add_zip_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the state and Census division for each export row's ZIP code."""
    study = Study(spark, data_dir)
    residences = study.export().select(*ID_COLUMNS, "zip_code")
    return add_region(residences, "zip_code", study.table("zip_lookup"))


def add_two_zip_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up regions for the current and prior ZIP codes, and flag moves between regions."""
    study = Study(spark, data_dir)
    residences = study.export().select(*ID_COLUMNS, "zip_code", "zip_prior")
    residences = residences.filter(any_non_empty(["zip_code", "zip_prior"]))
    output_columns = []
    for zip_col, suffix in (("zip_code", ""), ("zip_prior", "_prior")):
        residences = add_region(residences, zip_col, study.table("zip_lookup"), suffix)
        output_columns += [zip_col, f"region_state{suffix}", f"region{suffix}"]
    current_region, prior_region = (
        F.nullif(F.col(c), F.lit(OTHER_REGION)) for c in ("region", "region_prior")
    )
    return residences.select(
        *ID_COLUMNS, *output_columns, (current_region != prior_region).alias("moved")
    )
