"""Global and per-group top-k selection. Sort keys must break all ties that affect the result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.joins import union_all
from shelfrank.operators.numbering import with_row_number

# The maximum list length that is ranked in a single task.
SHORT_LIST_ROWS = 10_000
NUM_SALTS = 256


def with_rank(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group as ``rank``. Use ``top_k`` unless the groups are known to be small."""
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def _supports_window_group_limit(df: DataFrame, k: int | Column) -> bool:
    """Return whether Spark limits each group to ``k`` rows per input partition before the shuffle."""
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    return isinstance(k, int) and k <= threshold


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int | Column,
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``; ``k`` may differ between groups.

    No single task has to hold an entire group. For a small constant ``k``, Spark applies the limit to each input
    partition before the shuffle. Otherwise, each group is salted and the limit is first applied per salt bucket.
    """
    if not _supports_window_group_limit(df, k):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(NUM_SALTS))
        salted_window = Window.partitionBy(*keys, salt).orderBy(*order_by)
        df = df.withColumn("_place", F.row_number().over(salted_window))
        df = df.filter(F.col("_place") <= k).drop("_place")
    return rank_lists(df, keys, order_by, k if isinstance(k, int) else 0).filter(
        F.col("rank") <= k
    )


def get_max_requested_length(requests: DataFrame, length_col: Column | str) -> int:
    """Return the maximum requested list length, or 0 if there are no requests."""
    return requests.agg(F.max(length_col)).first()[0] or 0


def rank_lists(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    max_length: int,
) -> DataFrame:
    """Rank lists of caller-defined length like ``with_rank``, splitting them across tasks if ``max_length`` is large."""
    if max_length <= SHORT_LIST_ROWS:
        return with_rank(df, keys, order_by)
    numbered = with_row_number(df.drop("rank"), order_by, "rank", start=1, within=keys)
    return numbered.withColumn("rank", F.col("rank").cast("int"))


def first_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest ``order_by`` values, with ``rank`` as the first column."""
    if n <= SHORT_LIST_ROWS:
        # Take the top n rows of each partition, then collect the global top n into one sorted array.
        entry = F.struct(
            F.struct(*order_by).alias("key"), F.struct(*df.columns).alias("row")
        )
        top_rows = (
            df.orderBy(*order_by)
            .limit(max(n, 0))
            .agg(F.sort_array(F.collect_list(entry))["row"].alias("rows"))
        )
        ranked = top_rows.select(F.posexplode("rows")).selectExpr(
            "pos + 1 AS rank", "col.*"
        )
    else:
        ranked = with_row_number(df, order_by, "rank", start=1).filter(
            F.col("rank") <= n
        )
    return ranked.select(F.col("rank").cast("int"), *df.columns)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the highest ``precedence`` values per key, breaking ties by the other columns left to right.

    Nulls sort lowest. Unlike ``dropDuplicates``, the result does not depend on the input row order.
    """
    sort_cols = [
        *precedence,
        *(name for name in df.columns if name not in (*keys, *precedence)),
    ]
    deduplicated = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_winner"))
    return deduplicated.select(*keys, "_winner.*").select(*df.columns)


def merge_ranked_lists(
    ranked_lists: Sequence[DataFrame],
    keys: Sequence[str],
    max_length: int,
    item_col: str = "isbn",
) -> DataFrame:
    """Concatenate each key's ranked lists in order, keep each item's first occurrence, and truncate to ``max_length``.

    Each row keeps the columns of its source list, with its original ``rank`` as ``source_rank``.
    """
    combined = union_all(
        ranked.withColumnRenamed("rank", "source_rank").withColumn(
            "_list", F.lit(list_index)
        )
        for list_index, ranked in enumerate(ranked_lists)
    )
    order_by = ["_list", "source_rank"]
    partitioned = (
        combined.repartition(*keys) if max_length <= SHORT_LIST_ROWS else combined
    )
    first_occurrences = with_rank(partitioned, [*keys, item_col], order_by).filter(
        "rank = 1"
    )
    return (
        rank_lists(first_occurrences, keys, order_by, max_length)
        .filter(F.col("rank") <= max_length)
        .drop("_list")
    )
