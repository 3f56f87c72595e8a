"""Validate and deduplicate the raw exports into tables with one row per key.

IDs are compared exactly and never altered: case, spaces and leading zeros are significant.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import validity
from shelfrank.functions.parsing import parse_year
from shelfrank.functions.validity import MAX_RATING, MIN_INTERACTIONS, MIN_RATING
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.ranking import deduplicate_by_key
from shelfrank.operators.sizing import estimate_input_bytes, compute_task_count
from shelfrank.sources.schemas import PAIR_KEYS

# A task holds all of its pairs in memory. 4 MiB of Parquet is about half a million pairs.
MAX_TASK_BYTES = 4 << 20


def clean_ratings(
    ratings: DataFrame, min_rating: int = MIN_RATING, max_rating: int = MAX_RATING
) -> DataFrame:
    """Keep the highest valid rating per user-book pair. ``min_rating=1`` drops implicit (read but unscored) ratings."""
    valid_ratings = ratings.filter(validity.is_valid_rating(min_rating, max_rating))
    if (input_bytes := estimate_input_bytes(ratings)) > MAX_TASK_BYTES:
        # Duplicates are rare, so map-side aggregation would buffer a whole file split without shrinking the shuffle.
        valid_ratings = valid_ratings.repartition(
            compute_task_count(
                ratings.sparkSession, input_bytes, MAX_TASK_BYTES // 4, MAX_TASK_BYTES
            ),
            *PAIR_KEYS,
        )
    return valid_ratings.groupBy(*PAIR_KEYS).agg(F.max("rating").alias("rating"))


def valid_users(readers: DataFrame) -> DataFrame:
    """Keep rows that have a user ID and set out-of-range ages to null."""
    return readers.filter(validity.is_valid_user()).withColumn(
        "age", validity.valid_age_or_null(F.col("age"))
    )


def clean_users(readers: DataFrame) -> DataFrame:
    """Deduplicate valid users by ID, keeping the row with the greatest location, then the greatest age."""
    return deduplicate_by_key(valid_users(readers), ["user_id"], ["location", "age"])


def valid_books(books: DataFrame) -> DataFrame:
    """Keep rows that have an ISBN and a title, trim the title and author, and parse the year."""
    return books.filter(validity.is_valid_book()).withColumns(
        {
            "book_title": F.trim("book_title"),
            "book_author": F.trim("book_author"),
            "year_of_publication": parse_year(F.col("year_of_publication")),
        }
    )


def clean_books(books: DataFrame) -> DataFrame:
    """Deduplicate valid books by ISBN, keeping the greatest row when comparing columns from left to right."""
    return deduplicate_by_key(valid_books(books), ["isbn"])


def _count_by(ratings: DataFrame, key: str, output_col: str) -> DataFrame:
    return ratings.groupBy(key).agg(F.count("rating").alias(output_col))


def _get_active_ids(ratings: DataFrame, key: str, min_interactions: int) -> DataFrame:
    """Return the user or book IDs (``key``) with at least ``min_interactions`` cleaned ratings."""
    return (
        _count_by(ratings, key, "count")
        .filter(F.col("count") >= min_interactions)
        .select(key)
    )


def _filter_for_shuffle_reuse(ratings: DataFrame) -> DataFrame:
    """Filter on ``rating`` so that all consumers need the same columns and reuse the ``clean_ratings`` shuffle."""
    return ratings.filter(F.col("rating").isNotNull())


def filter_min_interactions(
    ratings: DataFrame,
    min_user_ratings: int = MIN_INTERACTIONS,
    min_book_ratings: int = MIN_INTERACTIONS,
) -> DataFrame:
    """Drop the cleaned ratings of sparse users and books. Both counts are computed once, before filtering."""
    ratings = _filter_for_shuffle_reuse(ratings)
    # Filter sparse books first, as they usually account for more ratings than sparse users.
    active_book_ratings = join_lookup(
        ratings, _get_active_ids(ratings, "isbn", min_book_ratings), "isbn"
    )
    return join_lookup(
        active_book_ratings,
        _get_active_ids(ratings, "user_id", min_user_ratings),
        "user_id",
    )


def _nullify_with_salted_join(
    ratings: DataFrame, key: str, min_interactions: int
) -> DataFrame:
    """Join with 64 salts to spread hot keys across tasks. Sparse IDs are replicated only for the salts they use."""
    salted_ratings = ratings.withColumn(
        "slice", F.pmod(F.xxhash64(*PAIR_KEYS), F.lit(64)).cast("int")
    )
    key_stats = salted_ratings.groupBy(key).agg(
        F.count("rating").alias("count"),
        F.expr("bit_or(shiftleft(1L, slice)) AS slices"),
    )
    used_salts = F.explode(
        F.expr("filter(sequence(0, 63), place -> bit_get(slices, place) = 1)")
    ).alias("slice")
    sparse_ids = key_stats.filter(F.col("count") < min_interactions).select(
        key, used_salts, F.lit(True).alias("is_sparse")
    )
    rating_or_null = F.when(
        F.col("is_sparse").isNull() & F.col(key).isNotNull(), F.col("rating")
    )
    return join_lookup(salted_ratings, sparse_ids, [key, "slice"], "left").select(
        *PAIR_KEYS, rating_or_null.alias("rating")
    )


def nullify_sparse_ratings(
    ratings: DataFrame, key: str, min_interactions: int = MIN_INTERACTIONS
) -> DataFrame:
    """Set ``rating`` to null where the user or book (``key``) has fewer than ``min_interactions`` cleaned ratings."""
    ratings = _filter_for_shuffle_reuse(ratings)
    if estimate_input_bytes(ratings) > MAX_TASK_BYTES:
        return _nullify_with_salted_join(ratings, key, min_interactions)
    flagged_ratings = join_lookup(
        ratings,
        _get_active_ids(ratings, key, min_interactions).withColumn(
            "is_active", F.lit(True)
        ),
        key,
        "left",
    )
    return flagged_ratings.select(
        *PAIR_KEYS, F.when(F.col("is_active"), F.col("rating")).alias("rating")
    )


def with_rating_counts(ratings: DataFrame) -> DataFrame:
    """Add ``user_ratings`` and ``book_ratings``, the number of cleaned ratings per user and per book."""
    ratings = _filter_for_shuffle_reuse(ratings)
    with_user_counts = join_lookup(
        ratings, _count_by(ratings, "user_id", "user_ratings"), "user_id"
    )
    return join_lookup(
        with_user_counts, _count_by(ratings, "isbn", "book_ratings"), "isbn"
    )
