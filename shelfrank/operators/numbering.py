"""Distributed row numbers and prefix sums that avoid processing a whole table or large group in one task.

Rows are range-partitioned into sorted partitions of similar size. Each partition computes local values and adds
the total of the preceding partitions as an offset, so only one subtotal per partition and group is combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.sources.scratch import materialize

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def _range_partition_with_offsets(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Range-partition the rows and add per-group offsets.

    ``_range`` is the partition ID, ``_position`` is the row's index within its group in that partition, and
    ``_before`` is the group's total weight in the preceding partitions.
    """
    ordered = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    position_cols = {
        "_table": F.lit(0),
        "_range": F.spark_partition_id(),
        "_position": position,
    }
    # Range boundaries are resampled on every evaluation, so materialize the partitions before computing their totals.
    partitioned = materialize(ordered.withColumns(position_cols))
    group_cols = list(within) or ["_table"]
    subtotals = partitioned.groupBy(*group_cols, "_range").agg(
        F.min("_position").alias("_first"), F.sum(weight).alias("_size")
    )
    running_total = F.sum("_size").over(
        Window.partitionBy(group_cols).orderBy("_range")
    )
    offsets = partitioned.join(
        subtotals.withColumn("_before", running_total - F.col("_size")),
        [*group_cols, "_range"],
    )
    return offsets.withColumn("_position", F.col("_position") - F.col("_first"))


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, beginning at ``start`` and following the given total order.

    With ``within``, each group is numbered independently, regardless of its size. Those columns must not be null.
    """
    partitioned = _range_partition_with_offsets(df, within, order_by, F.lit(1))
    return partitioned.select(
        *df.columns, (F.col("_before") + F.col("_position") + start).alias(output_col)
    )


def with_running_offset(
    df: DataFrame,
    order_by: Sequence[Column | str],
    size_col: str,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of the integer column ``size_col`` over all preceding rows in the group."""
    partitioned = _range_partition_with_offsets(df, within, order_by, F.col(size_col))
    running_total = F.sum(size_col).over(
        Window.partitionBy("_range", *within).orderBy("_position")
    )
    return partitioned.select(
        *df.columns,
        (F.col("_before") + running_total - F.col(size_col)).alias(output_col)
    )
