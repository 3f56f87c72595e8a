"""Mergeable quantile sketches stored as DataFrames (DDSketch: Masson, Rim and Lee, 2019).

A sketch counts values in logarithmically spaced buckets, so every quantile estimate is accurate to within
``RELATIVE_ERROR``. Sketches merge by summing counts, so the result is independent of partitioning and merge order.
Values below two billion need fewer than 1,600 rows per group, regardless of input size.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
MIN_INDEXABLE_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch per group, as rows of ``bucket`` and ``count``.

    Values below ``MIN_INDEXABLE_VALUE`` are clamped to it.
    """
    bucket = F.ceil(
        F.log(F.greatest(value, F.lit(MIN_INDEXABLE_VALUE)))
        / log(_BUCKET_GROWTH_FACTOR)
    )
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches that share the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def bucket_value() -> Column:
    """Return the representative value of a row's ``bucket``."""
    return (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (1 + _BUCKET_GROWTH_FACTOR)
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each group's ``count`` and one quantile column per keyword argument.

    Each estimate is the lowest bucket value whose cumulative fraction is at least the requested quantile.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(group_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(group_window)
    quantile_cols = (
        F.min(F.when(F.col("reached") >= quantile, bucket_value())).alias(name)
        for name, quantile in quantiles.items()
    )
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_cols)
    )
