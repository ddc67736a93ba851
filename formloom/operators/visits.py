"""Longitudinal analysis of participant visits.

A `schedule` lists the planned events in order; a visit number is a zero-based index into it.
Rows are aggregated by record and visit, month or day before any window function runs, so the rows
per record in a window partition are bounded by the study timeline, not by the input row count.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formloom.functions.cells import (
    any_non_empty,
    as_column,
    evaluate_once,
    quote_identifier,
)
from formloom.functions.dates import MONTH_SUFFIX, YEAR_SUFFIX, partial_date
from formloom.functions.recodes import site_code, visit_number
from formloom.functions.values import parse_iso_date, null_if_empty
from formloom.names import EVENT, RECORD, REFUSED
from formloom.operators.people import assign_study_groups, aggregate_by_record


def carry_forward(
    export: DataFrame, fields: Sequence[str], schedule: Sequence[str]
) -> DataFrame:
    """Forward-fill each field's `answer` by `visit_no`, counting the visits since it was observed.

    Each series runs from the field's first answer to the record's last visit. Refusals are treated
    as missing.
    """
    visit_no = F.col("visit_no")
    answer_aggs = [
        F.max(F.nullif(null_if_empty(field), F.lit(REFUSED))).alias(field)
        for field in fields
    ]
    visits = (
        export.filter(F.col(EVENT).isin(*schedule))
        .groupBy(RECORD, visit_number(schedule).alias("visit_no"))
        .agg(*answer_aggs)
    )
    record_window = Window.partitionBy(RECORD).orderBy(visit_no.desc())
    later_visits_window = record_window.rowsBetween(Window.unboundedPreceding, -1)
    last_visit = F.max(visit_no).over(record_window)
    spans = (
        F.struct(
            F.lit(field).alias("field_name"),
            as_column(field).alias("answer"),
            F.coalesce(
                F.min(F.when(as_column(field).isNotNull(), visit_no)).over(
                    later_visits_window
                )
                - 1,
                last_visit,
            ).alias("until"),
        )
        for field in fields
    )
    return (
        visits.select(
            RECORD, visit_no.alias("observed"), F.array(*spans).alias("spans")
        )
        .select(RECORD, "observed", F.inline_outer("spans"))
        .filter(F.col("answer").isNotNull())
        .withColumn("visit_no", F.explode(F.sequence("observed", "until")))
        .withColumn("visits_carried", visit_no - F.col("observed"))
        .select(RECORD, "field_name", "visit_no", "answer", "visits_carried")
    )


def retention(
    export: DataFrame,
    schedule: Sequence[str],
    as_of: datetime.date,
    *,
    days_between: int = 91,
    grace_days: int = 30,
) -> DataFrame:
    """Compute retention per enrollment quarter and visit, among the records due by `as_of`."""
    participants = aggregate_by_record(
        export.filter(any_non_empty(["enroll_dt", "visit_dt"])),
        enrolled=F.min(parse_iso_date("enroll_dt")),
        attended=F.collect_set(F.when(F.col("visit_dt") != "", visit_number(schedule))),
    )
    visit_no = F.col("visit_no")
    due_date = F.date_add("enrolled", visit_no * days_between + grace_days)
    return (
        participants.withColumn(
            "visit_no", F.explode(F.sequence(F.lit(0), F.lit(len(schedule) - 1)))
        )
        .filter(due_date <= F.lit(as_of))
        .groupBy(F.trunc("enrolled", "quarter").alias("enroll_quarter"), "visit_no")
        .agg(
            F.count("*").alias("n_due"),
            F.count_if(F.array_contains("attended", visit_no)).alias("n_attended"),
        )
        .withColumn("retention", F.col("n_attended") / F.col("n_due"))
    )


def window_deviations(
    export: DataFrame,
    schedule: Sequence[str],
    *,
    days_between: int = 91,
    grace_days: int = 30,
) -> DataFrame:
    """Return visits more than `grace_days` 'early' or 'late', with `target_date` and `days_off`.

    Visit n is due `n * days_between` days after enrollment. If an enrollment or visit has multiple
    dates, the earliest is used.
    """
    visit_dates = (
        export.filter(any_non_empty(["enroll_dt", "visit_dt"]))
        .groupBy(RECORD, visit_number(schedule).alias("visit_no"))
        .agg(
            F.min(parse_iso_date("enroll_dt")).alias("enrolled"),
            F.min(parse_iso_date("visit_dt")).alias("visit_date"),
        )
    )
    enrollment_date = F.min("enrolled").over(Window.partitionBy(RECORD))
    days_off = F.col("days_off")
    return (
        visit_dates.withColumn(
            "target_date", F.date_add(enrollment_date, F.col("visit_no") * days_between)
        )
        .withColumn("days_off", F.datediff("visit_date", "target_date"))
        .filter(F.abs(days_off) > grace_days)
        .withColumn("deviation", F.when(days_off < 0, "early").otherwise("late"))
        .drop("enrolled")
    )


def scale_scores(
    export: DataFrame,
    items: Sequence[str],
    n_points: int,
    min_items: int,
    schedule: Sequence[str],
) -> DataFrame:
    """Compute a scale's mean `score` per record and `visit_no` with at least `min_items` answered.

    Items are coded '1' to `n_points`. If an item has multiple answers, the maximum is used.
    """
    valid_codes = ",".join(str(point + 1) for point in range(n_points))
    item_score_exprs = [
        f"max(find_in_set({quote_identifier(item)}, '{valid_codes}'))" for item in items
    ]
    return (
        export.filter(any_non_empty(items) & F.col(EVENT).isin(*schedule))
        .groupBy(RECORD, visit_number(schedule).alias("visit_no"))
        .agg(
            F.expr(
                f"filter(array({', '.join(item_score_exprs)}), point -> point > 0) AS points"
            )
        )
        .filter(F.size("points") >= min_items)
        .selectExpr(
            RECORD,
            "visit_no",
            "reduce(points, 0, (a, b) -> a + b) / size(points) AS score",
        )
    )


def illness_spells(export: DataFrame, field: str, schedule: Sequence[str]) -> DataFrame:
    """Return `study_grp`, `visits_elapsed` and `ended` for each record that reported illness.

    A spell runs from the first ill visit (`field` is '1') to the next well visit. If there is none,
    it is right-censored at the last ill visit. A visit with both answers is treated as ill.
    """
    visit_no = visit_number(schedule)
    participants = assign_study_groups(
        export,
        ill=F.collect_set(F.when(as_column(field) == "1", visit_no)),
        well=F.collect_set(F.when(as_column(field) == "0", visit_no)),
    )
    onset_visit = F.array_min("ill")
    recovery_visit = F.array_min(
        F.filter(F.array_except("well", "ill"), lambda visit: visit > onset_visit)
    )
    return participants.filter(onset_visit.isNotNull()).select(
        RECORD,
        "study_grp",
        (F.coalesce(recovery_visit, F.array_max("ill")) - onset_visit).alias(
            "visits_elapsed"
        ),
        recovery_visit.isNotNull().alias("ended"),
    )


def kaplan_meier(
    spells: DataFrame, group_col: str, time_col: str, event_col: str = "ended"
) -> DataFrame:
    """Compute `n_at_risk`, `n_ended`, `n_censored` and `survival` per group and observed time."""
    event_counts = spells.groupBy(group_col, time_col).agg(
        F.count_if(event_col).alias("n_ended"),
        F.count_if(~F.col(event_col)).alias("n_censored"),
    )
    time_window = Window.partitionBy(group_col).orderBy(time_col)
    n_removed = F.col("n_ended") + F.col("n_censored")
    n_at_risk = (
        F.sum(n_removed).over(Window.partitionBy(group_col))
        - F.sum(n_removed).over(time_window)
        + n_removed
    )
    return event_counts.select(
        group_col, time_col, n_at_risk.alias("n_at_risk"), "n_ended", "n_censored"
    ).withColumn(
        "survival",
        F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(time_window),
    )


def reported_months(
    export: DataFrame, indicator_by_prefix: Mapping[str, str], as_of_year: int
) -> DataFrame:
    """Return one row per dated report, with `record_id`, `report` and `month_start`.

    `indicator_by_prefix` maps each partial date prefix to the field that must be '1' for the date
    to be included.
    """
    report_structs = (
        F.struct(
            F.when(as_column(field) == "1", prefix).alias("report"),
            *(
                as_column(prefix + suffix).alias(f"report{suffix}")
                for suffix in (YEAR_SUFFIX, MONTH_SUFFIX)
            ),
        )
        for prefix, field in indicator_by_prefix.items()
    )
    month_start = evaluate_once(partial_date("report", as_of_year)).alias("month_start")
    return (
        export.select(RECORD, F.inline(F.array(*report_structs)))
        .filter("report IS NOT NULL")
        .select(RECORD, "report", month_start)
        .filter("month_start IS NOT NULL")
    )


def monthly_curve(reports: DataFrame) -> DataFrame:
    """Count distinct records per site and month, with a running total.

    Missing months between a site's first and last report are filled with a count of zero.
    """
    monthly_counts = reports.groupBy(site_code().alias("site"), "month_start").agg(
        F.count_distinct(RECORD).alias("n_records")
    )
    site_window = Window.partitionBy("site").orderBy("month_start")
    gap_end = F.coalesce(
        F.add_months(F.lead("month_start").over(site_window), -1), "month_start"
    )
    month_range = F.sequence("month_start", "gap_end", F.expr("INTERVAL 1 MONTH"))
    return (
        monthly_counts.withColumns(
            {"gap_end": gap_end, "n_cumulative": F.sum("n_records").over(site_window)}
        )
        .select("*", F.posexplode(month_range).alias("step", "month"))
        .select(
            "site",
            F.col("month").alias("month_start"),
            F.when(F.col("step") == 0, F.col("n_records"))
            .otherwise(0)
            .alias("n_records"),
            "n_cumulative",
        )
    )


def doses_before_infections(reports: DataFrame, dose_report: str) -> DataFrame:
    """Summarize vaccine doses from earlier months for each record and infection month.

    Rows whose `report` equals `dose_report` are doses; all other reports are infections.
    """
    is_dose = F.col("report") == dose_report
    participants = aggregate_by_record(
        reports,
        doses=F.collect_set(F.when(is_dose, F.col("month_start"))),
        infections=F.collect_set(F.when(~is_dose, F.col("month_start"))),
    )
    infection_date = F.col("infection_date")
    last_dose_date = F.array_max("earlier")
    return (
        participants.withColumn("infection_date", F.explode("infections"))
        .withColumn(
            "earlier", F.filter("doses", lambda dose_date: dose_date < infection_date)
        )
        .select(
            RECORD,
            infection_date,
            last_dose_date.alias("last_dose_date"),
            F.months_between(infection_date, last_dose_date)
            .cast("int")
            .alias("months_since_dose"),
            F.size("earlier").cast("bigint").alias("n_earlier_doses"),
        )
    )
