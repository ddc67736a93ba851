"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    id_col: str,
    one_in: int,
    *,
    seed: int = 0,
    bucket_bits: int = 12,
) -> DataFrame:
    """Sample 1/`one_in` of each stratum, rounded up, and add the stratum size as `n_in_stratum`.

    `df` must have one row per value of `id_col`. The rows with the smallest hashes are selected,
    so each has the same selection probability and the sample is reproducible.

    Ranking a whole stratum would run in a single task. Instead, hashes are counted in
    2^`bucket_bits` range buckets, and rows are ranked within each bucket that the sample needs.
    """
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), id_col)).withColumn(
        "_range", F.shiftright("_draw", 64 - bucket_bits)
    )
    bucket_size = F.col("_size")
    window = Window.partitionBy(stratum_col)
    sample_size = F.expr(f"(n_in_stratum + {one_in:d} - 1) div {one_in:d}")
    buckets = (
        hashed.groupBy(stratum_col, "_range")
        .agg(F.count("*").alias("_size"))
        .withColumn("n_in_stratum", F.sum(bucket_size).over(window))
        .withColumn(
            "_wanted",
            sample_size
            - (F.sum(bucket_size).over(window.orderBy("_range")) - bucket_size),
        )
        .filter(F.col("_wanted") > 0)
    )
    rank = F.row_number().over(
        Window.partitionBy(stratum_col, "_range").orderBy("_draw", id_col)
    )
    return (
        hashed.join(buckets, [stratum_col, "_range"])
        .withColumn("_rank", rank)
        .filter(F.col("_rank") <= F.col("_wanted"))
        .select(*df.columns, "n_in_stratum")
    )
