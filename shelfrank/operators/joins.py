"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table with skewed keys to a lookup table that has few rows per key.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise, adaptive query execution splits a hot key's
    partition across tasks, but only if both sides come directly from a shuffle and no downstream step relies
    on the join's partitioning. Joining ratings to their own per-user aggregate breaks the first condition,
    and grouping by user afterwards breaks the second. Adding a hash of the key to the join keys gives the
    join its own partitioning, so both conditions always hold.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(
        *(F.col(key).cast(facts.schema[key].dataType) for key in keys)
    )
    left = facts.withColumn("_digest", key_hash)
    right = lookup.withColumn("_digest", key_hash)
    lookup_cols = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in lookup.columns if name not in keys]
    )
    return left.join(right, ["_digest", *keys], how).select(
        *facts.columns, *lookup_cols
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_missing_labels(report: DataFrame, **labels: Sequence) -> DataFrame:
    """Add a zero-filled row for each expected label that is missing from the report.

    Each keyword names a column and lists its expected values. Multiple keywords are zipped into rows.
    """
    expected = report.sparkSession.createDataFrame(
        pa.table(labels), report.select(*labels).schema
    )
    return expected.join(report, list(labels), "left").fillna(0)
