"""Mergeable quantile sketches with a bounded relative error (DDSketch; Masson, Rim and Lee, 2019).

A sketch is the set of (``bucket``, ``n``) rows for one key: a histogram with logarithmically sized buckets. Sketches
merge by adding counts, so they are built by partial aggregation, have a few hundred rows regardless of group
size, and do not depend on the order or partitioning of the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Sentinel bucket for zeros. The index is low enough that the bucket's value underflows to 0.
ZERO_BUCKET = -(10**6)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key from a non-negative column, ignoring nulls."""
    bucket = F.when(
        F.col(value_col) > 0, F.ceil(F.log(BUCKET_GROWTH_FACTOR, value_col))
    ).otherwise(ZERO_BUCKET)
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the given keys by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return the value count ``n`` and an estimate of each named quantile for every sketch."""
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("n").over(key_window.orderBy("bucket")) / F.sum(
        "n"
    ).over(key_window)
    bucket_value = F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") * (
        2 / (BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = [
        F.min(F.when(F.col("reached") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *estimates)
    )
