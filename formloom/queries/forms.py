"""Queries that plan, extract, audit and reshape each cohort's forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.names import FORM, ID_COLUMNS
from formloom.operators import metadata, reshape
from formloom.operators.forms import (
    extract_form_table,
    union_form_tables,
    render_answers,
    stack_forms,
)
from formloom.operators.keys import audit_keys, describe_duplicate_keys
from formloom.operators.people import VACCINE_FORM
from formloom.operators.tables import select_columns, union_all
from formloom.plans.cohorts import ADULT, PEDIATRIC, PREGNANCY
from formloom.plans.dictionary import Field
from formloom.plans.forms import get_form_by_name, plan_forms
from formloom.queries.study import (
    CURRENT_DT,
    EXPORTED_COHORTS,
    PRIOR_DT,
    SCHEDULE,
    SYMPTOMS,
    Study,
)

_TREATMENT_COLUMNS = (
    "rx_yn",
    "rx_care",
    "rx_drug___1",
    "rx_drug___2",
    "rx_drug___3",
    "rx_days",
)
_VACCINE_ANSWERS = ("vacc_vaccyn", "vacc_dty", "vacc_dtm", "vacc_doses")
_VACCINE_PRODUCTS = ("vacc_type___1", "vacc_type___2", "vacc_type___3", "vacc_type___4")


def _planned_columns(spark: SparkSession, study: Study) -> DataFrame:
    exports = {cohort.name: study.export(cohort) for cohort in EXPORTED_COHORTS}
    return metadata.form_columns(
        study.table("data_dictionary"),
        metadata.build_column_table(spark, exports, "cohort"),
        "cohort",
        with_status=tuple(c.name for c in EXPORTED_COHORTS if c.status_is_answer),
    )


def plan_form_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each form's export columns, flagging those that mark a row as answered."""
    column_plan = _planned_columns(spark, Study(spark, data_dir))
    return column_plan.select(
        "cohort", FORM, "column_name", "column_no", "kind", "is_check"
    )


def list_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cohort's forms in dictionary order.

    The result shows which forms produce a table and which are joined into the core table.
    """
    study = Study(spark, data_dir)
    cohort = F.col("cohort")
    dictionary = study.table("data_dictionary").filter(
        cohort.isin([c.name for c in EXPORTED_COHORTS])
    )
    forms = metadata.summarize_forms(
        dictionary, study.table("event_map"), _planned_columns(spark, study), "cohort"
    )
    has_core = cohort.isin(
        [c.name for c in EXPORTED_COHORTS if c.placeholder_core is None]
    )
    return forms.withColumn("core_no", F.when(has_core, F.col("core_no")))


def audit_form_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each cohort's forms for uniqueness on record, event and instance."""
    study = Study(spark, data_dir)
    return union_all(
        audit_keys(study.export(cohort), study.forms(cohort)).select(
            F.lit(cohort.name).alias("cohort"), "*"
        )
        for cohort in EXPORTED_COHORTS
    )


def list_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the adult forms, with the fields that sites need to reconcile."""
    study = Study(spark, data_dir)
    return describe_duplicate_keys(study.export(), study.forms())


def split_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pregnancy export, which is very wide and has no repeating forms, into form rows."""
    study = Study(spark, data_dir)
    return render_answers(stack_forms(study.export(PREGNANCY), study.forms(PREGNANCY)))


def extract_treatment_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the adult treatment form as a separate table, keeping only baseline rows."""
    study = Study(spark, data_dir)
    table = extract_form_table(
        study.export(), get_form_by_name(study.forms(), "covid_treatment")
    )
    return select_columns(table, [*ID_COLUMNS, *_TREATMENT_COLUMNS, FORM])


def stack_cohort_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the vaccine form across both adult releases and the pediatric release for pooling."""
    study = Study(spark, data_dir)
    fields = [Field(name, VACCINE_FORM) for name in (*_VACCINE_ANSWERS, "vacc_type")]
    sources = (
        (ADULT, PRIOR_DT, study.prior_export()),
        (ADULT, CURRENT_DT, study.export(ADULT)),
        (PEDIATRIC, CURRENT_DT, study.export(PEDIATRIC)),
    )
    tables = {}
    for cohort, dt, export in sources:
        form = get_form_by_name(
            plan_forms(fields, export.columns, cohort), VACCINE_FORM
        )
        tables[cohort.name, dt] = extract_form_table(export, form)
    columns = [
        *ID_COLUMNS,
        *_VACCINE_ANSWERS,
        *_VACCINE_PRODUCTS,
        "vaccine_status_complete",
    ]
    return select_columns(union_form_tables(tables), ["cohort", "dt", *columns])


def answers_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the adult export to one row per answer, with its form and field type."""
    study = Study(spark, data_dir)
    return reshape.unpivot_answers(study.export(), study.fields())


def checkbox_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each checkbox field's columns into a single list of selected options."""
    study = Study(spark, data_dir)
    return reshape.collect_checked_options(study.export(), study.fields())


def pivot_answers_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each participant's symptom answers to one column per field and scheduled visit."""
    event_labels = {event: event.removesuffix("_arm_1") for event in SCHEDULE}
    export = Study(spark, data_dir).export()
    return reshape.pivot_by_event(export, [*SYMPTOMS, "ongoing_yn"], event_labels)


def summarize_repeating_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each repeating form per record and event, with its primary field's latest value."""
    primary_field_by_form = {
        "symptom_diary": "severity",
        "lab_results": "lab_value",
        "medications": "med_name",
        "end_of_study": "exit_reason",
    }
    return reshape.latest_instances(
        Study(spark, data_dir).export(), primary_field_by_form
    )
