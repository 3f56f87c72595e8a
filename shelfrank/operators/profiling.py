"""Profiling of dataset sizes and distributions, used to plan a training run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfrank.functions.validity import is_valid_rating
from shelfrank.operators.cleaning import with_rating_counts
from shelfrank.operators.joins import union_all
from shelfrank.operators.splitting import SPLITS
from shelfrank.sources.schemas import ITEM, SIDES, USER

PERCENTILES = (10, 25, 50, 75, 90, 95, 99)
MIN_INTERACTION_THRESHOLDS = (1, 2, 3, 5, 10, 20)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its position, type, null count and the table's size, using a single scan."""
    fields = df.schema.fields
    column_profiles = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(len(fields)).alias("column_count"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
        )
        for position, field in enumerate(fields, start=1)
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile several named tables and union the results into one report."""
    return union_all(profile_table(df, name) for name, df in tables.items())


def show_samples(tables: Mapping[str, DataFrame], num_rows: int = 5) -> None:
    """Print each table's partition count, schema and sample rows for manual inspection."""
    for name, df in tables.items():
        print(f"{name} ({df.rdd.getNumPartitions()} partitions)")
        df.printSchema()
        df.show(num_rows, truncate=False)


def _group_by_side_and_id(ratings: DataFrame) -> GroupedData:
    """Explode each rating into a user row and a book row, then group by ``side`` and ``id``."""
    side_ids = [
        F.struct(F.lit(side.name).alias("side"), F.col(side.key).alias("id"))
        for side in SIDES
    ]
    return ratings.select("*", F.inline(F.array(*side_ids))).groupBy("side", "id")


def count_activity(ratings: DataFrame) -> DataFrame:
    """Return ``side``, ``id`` and ``rating_count`` for every user and every book."""
    return _group_by_side_and_id(ratings).agg(F.count("*").alias("rating_count"))


def _summarise_subsets(
    ratings: DataFrame, label_col: str, subsets: Mapping[str | int, Column]
) -> DataFrame:
    """Compute exact rating, user and book counts per subset in a single pass. ``label_col`` identifies the subset."""
    id_counts = _group_by_side_and_id(ratings).agg(
        *(
            F.count_if(condition).alias(f"in_{label}")
            for label, condition in subsets.items()
        )
    )

    def build_summary(label: str | int) -> Column:
        count = F.col(f"in_{label}")
        return F.struct(
            F.lit(label).alias(label_col),
            F.coalesce(F.sum(F.when(USER.matches(), count)), F.lit(0)).alias(
                "rating_count"
            ),
            F.count_if(USER.matches() & (count > 0)).alias("users"),
            F.count_if(ITEM.matches() & (count > 0)).alias("books"),
        )

    return id_counts.agg(
        F.array(*map(build_summary, subsets)).alias("summaries")
    ).select(F.inline("summaries"))


def interaction_summary(ratings: DataFrame) -> DataFrame:
    """Compute exact rating, user and book counts per ``split`` and overall ('all')."""
    split_filters = {split: F.col("split") == split for split in SPLITS}
    return _summarise_subsets(ratings, "split", split_filters | {"all": F.lit(True)})


def compute_threshold_tradeoff(
    clean_ratings: DataFrame, thresholds: Sequence[int] = MIN_INTERACTION_THRESHOLDS
) -> DataFrame:
    """Report the counts and rating matrix density that ``filter_min_interactions`` would yield at each threshold."""
    min_count = F.least("user_ratings", "book_ratings")
    summary = _summarise_subsets(
        with_rating_counts(clean_ratings),
        "minimum",
        {threshold: min_count >= threshold for threshold in thresholds},
    )
    return summary.withColumn(
        "density",
        F.try_divide("rating_count", F.col("users").cast("double") * F.col("books")),
    )


def _estimate_distinct(*columns: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS))


def approx_interaction_summary(ratings: DataFrame) -> DataFrame:
    """Estimate the distinct users, books and pairs in the valid rows of a raw export. Only sketches are shuffled."""
    return ratings.filter(is_valid_rating()).agg(
        F.count("*").alias("row_count"),
        _estimate_distinct("user_id").alias("users"),
        _estimate_distinct("isbn").alias("books"),
        _estimate_distinct("user_id", "isbn").alias("pairs"),
    )


def approx_activity_quantiles(
    clean_ratings: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of rating counts per user and per book, with relative rank error up to ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    by_side = (
        count_activity(clean_ratings)
        .groupBy("side")
        .agg(
            F.count("*").alias("id_count"),
            F.percentile_approx("rating_count", probabilities, accuracy).alias("at"),
        )
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "at"))
    exploded = by_side.select(
        "side", "id_count", quantiles.alias("percentile", "rating_count")
    )
    return exploded.select("side", "percentile", "id_count", "rating_count")
