"""Time series operators: an as-of join and detection of consecutive-day episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formloom.names import RECORD


def latest_results(
    visits: DataFrame, results: DataFrame, max_age_days: int
) -> DataFrame:
    """As-of join each visit to the record's latest result per test, up to `max_age_days` old.

    `visits` has distinct rows with `record_id` and `visit_date`; `results` has `record_id`, `test`,
    `result_date` and `value`. Same-day results resolve to the maximum value. An unmatched visit
    produces one row with null result columns.

    A result is valid until it expires or is superseded by the next result of the same test, so a
    visit matches at most one per test. The join key includes a date bucket the size of the lookback
    window, which avoids comparing each visit with the record's entire history.
    """

    def get_date_bucket(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / (max_age_days + 1))

    window = Window.partitionBy(RECORD, "test").orderBy("result_date")
    valid_until = F.least(
        F.lead("result_date").over(window) - 1, F.col("result_date") + max_age_days
    )
    intervals = (
        results.groupBy(RECORD, "test", "result_date")
        .agg(F.max("value").alias("value"))
        .withColumn("_until", valid_until)
        .withColumn(
            "_period",
            F.explode(
                F.sequence(get_date_bucket("result_date"), get_date_bucket("_until"))
            ),
        )
        .withColumnRenamed(RECORD, "_record")
    )
    join_condition = (
        (F.col(RECORD) == F.col("_record"))
        & (get_date_bucket("visit_date") == F.col("_period"))
        & F.col("visit_date").between(F.col("result_date"), F.col("_until"))
    )
    # Force a sort-merge join: size estimates based on compressed files make the results of a
    # sparse export appear small enough to broadcast.
    return (
        visits.join(intervals.hint("merge"), join_condition, "left")
        .drop("_record", "_until", "_period")
        .withColumn("days_before", F.datediff("visit_date", "result_date"))
    )


def severe_episodes(entries: DataFrame, threshold: int) -> DataFrame:
    """Find each record's maximal runs of consecutive days with `severity` at or above `threshold`.

    `entries` has `record_id`, `day` and `severity`. Entries are first aggregated to the daily
    maximum severity, so the window processes one row per record and day.
    """
    severe_days = (
        entries.filter(F.col("day").isNotNull() & (F.col("severity") >= threshold))
        .groupBy(RECORD, "day")
        .agg(F.max("severity").alias("severity"))
    )
    # Gaps and islands: the date minus its row number is constant within a run, so it identifies it.
    run_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy(RECORD).orderBy("day")
    )
    return (
        severe_days.withColumn("run", run_id)
        .groupBy(RECORD, "run")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            F.max("severity").alias("peak_severity"),
            F.avg("severity").alias("mean_severity"),
        )
        .drop("run")
    )
