"""User, item and interaction features for the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.validity import MIN_INTERACTIONS
from shelfrank.operators.cleaning import nullify_sparse_ratings
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.numbering import with_running_offset
from shelfrank.sources.schemas import PAIR_KEYS

# Values imputed for a missing age or year of publication.
UNKNOWN_AGE = 0
UNKNOWN_YEAR = 2000

_DEFAULT_STATISTICS = {"num_ratings": 0, "avg_rating": 0.0, "stddev_rating": 0.0}


def _rating_aggregates() -> list[Column]:
    return [
        F.count("rating").alias("num_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
    ]


def compute_rating_statistics(ratings: DataFrame, key: str) -> DataFrame:
    """Compute the rating count, mean and sample standard deviation per user or book (``key``)."""
    return ratings.groupBy(key).agg(*_rating_aggregates())


def compute_filtered_statistics(
    ratings: DataFrame, key: str, min_interactions: int = MIN_INTERACTIONS
) -> DataFrame:
    """Return the same result as ``compute_rating_statistics`` after ``filter_min_interactions``, with one fewer join.

    The aggregation itself shows whether a ``key`` is sparse, so only the other key needs a lookup.
    """
    (other_key,) = set(PAIR_KEYS) - {key}
    statistics = (
        nullify_sparse_ratings(ratings, other_key, min_interactions)
        .groupBy(key)
        .agg(F.count("*").alias("all"), *_rating_aggregates())
    )
    return statistics.filter(
        (F.col("all") >= min_interactions) & (F.col("num_ratings") > 0)
    ).drop("all")


def user_features(statistics: DataFrame, users: DataFrame) -> DataFrame:
    """Left join cleaned users to the output of ``compute_rating_statistics``, filling null statistics with 0."""
    return users.join(statistics, "user_id", "left").fillna(
        _DEFAULT_STATISTICS | {"age": UNKNOWN_AGE}
    )


def item_features(statistics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join cleaned books to the output of ``compute_rating_statistics``, filling null statistics with 0."""
    return catalog.join(statistics, "isbn", "left").fillna(
        _DEFAULT_STATISTICS | {"year_of_publication": UNKNOWN_YEAR}
    )


def build_interaction_features(
    ratings: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Add each rating's deviation from its user and item means, taken from the two feature tables.

    Ratings whose user or book has no features are dropped.
    """
    user_means = users.select("user_id", F.col("avg_rating").alias("user_avg_rating"))
    item_means = items.select("isbn", F.col("avg_rating").alias("item_avg_rating"))
    return join_lookup(
        join_lookup(ratings, user_means, "user_id"), item_means, "isbn"
    ).withColumns(
        {
            "rating_diff_user": F.col("rating") - F.col("user_avg_rating"),
            "rating_diff_item": F.col("rating") - F.col("item_avg_rating"),
        }
    )


def build_ranking_groups(pairs: DataFrame) -> DataFrame:
    """Compute each user's group size and start offset when all pairs are sorted by user."""
    group_sizes = pairs.groupBy("user_id").agg(F.count("*").alias("group_size"))
    return with_running_offset(group_sizes, ["user_id"], "group_size", "group_start")
