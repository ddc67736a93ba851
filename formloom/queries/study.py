"""Study tables and protocol constants shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formloom.functions.cells import quote_literal
from formloom.names import BASELINE
from formloom.plans.cohorts import ADULT, PEDIATRIC, PREGNANCY, Cohort
from formloom.plans.dictionary import Field, read_fields
from formloom.plans.forms import Form, plan_forms
from formloom.sources.listing import LISTING_SCHEMA
from formloom.sources.releases import Release
from formloom.sources.storage import escape_glob_path

PRIOR_DT = "20240306"
CURRENT_DT = "20251206"
NEXT_DT = "20260306"
AS_OF_YEAR = 2025

EXPORTED_COHORTS = (ADULT, PEDIATRIC, PREGNANCY)
SCHEDULE = (BASELINE, *(f"followup_{n}_arm_1" for n in range(1, 13)))
SYMPTOMS = (
    "sym_fatigue",
    "sym_cough",
    "sym_headache",
    "sym_sleep",
    "sym_breath",
    "sym_smell",
    "sym_fog",
    "sym_dizzy",
    "sym_chest",
    "sym_joint",
    "sym_stomach",
    "sym_mood",
)
DATE_PREFIXES = ("index", "vacc", "reinf", "med")

# Tables with a fixed schema. Export schemas are inferred from their files.
_SCHEMAS = {
    "data_dictionary": (
        "line_no bigint, cohort string, field_name string, form_name string, field_type string,"
        " field_label string, select_choices_or_calculations string, text_validation_type string,"
        " text_validation_min string, text_validation_max string, branching_logic string,"
        " required_field string"
    ),
    "event_map": (
        "line_no bigint, cohort string, arm_num string, unique_event_name string, form string"
    ),
    "zip_lookup": "line_no bigint, zip string, state string, place_name string",
    "lake_files": LISTING_SCHEMA,
    "load_requests": (
        "request_id bigint, workspace string, cohort string, dt string, recompile boolean"
    ),
    "file_texts": "file_path string, file_text string",
}


class Study:
    """Reader for a study's Parquet tables, stored at `{data_dir}/{name}.parquet`.

    These are one export per cohort (e.g. `adult_export`), the previous `adult_export_prior`, the
    incremental changes in `adult_increments`, and the fixed-schema tables in `_SCHEMAS`.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir)
        self._opened: dict[str, DataFrame] = {}
        self._fields: dict[str, list[Field]] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            path = escape_glob_path(f"{self._data_dir}/{name}.parquet")
            self._opened[name] = self._spark.read.load(
                path, "parquet", _SCHEMAS.get(name)
            )
        return self._opened[name]

    def export(self, cohort: Cohort = ADULT) -> DataFrame:
        return self.table(f"{cohort.name}_export")

    def prior_export(self) -> DataFrame:
        return self.table("adult_export_prior")

    def adult_releases(self) -> dict[str, DataFrame]:
        """Return the adult exports keyed by release date, in ascending order."""
        return {PRIOR_DT: self.prior_export(), CURRENT_DT: self.export()}

    def dictionary(self, cohort: Cohort = ADULT) -> DataFrame:
        return self.table("data_dictionary").filter(
            f"cohort = {quote_literal(cohort.name)}"
        )

    def event_map(self, cohort: Cohort = ADULT) -> DataFrame:
        return self.table("event_map").filter(f"cohort = {quote_literal(cohort.name)}")

    def release(self, cohort: Cohort = ADULT) -> Release:
        return Release(
            self.export(cohort), self.dictionary(cohort), self.event_map(cohort)
        )

    def fields(self, cohort: Cohort = ADULT) -> list[Field]:
        if cohort.name not in self._fields:
            self._fields[cohort.name] = read_fields(self.dictionary(cohort))
        return self._fields[cohort.name]

    def forms(self, cohort: Cohort = ADULT) -> list[Form]:
        return plan_forms(self.fields(cohort), self.export(cohort).columns, cohort)
