"""Data quality reports on what permissive parsing and cleaning silently drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import validity
from shelfrank.functions.parsing import normalize_id, count_fields
from shelfrank.operators.cleaning import nullify_sparse_ratings, clean_ratings
from shelfrank.operators.indexing import union_sides
from shelfrank.operators.joins import join_lookup, union_all
from shelfrank.operators.profiling import count_activity
from shelfrank.sources.csv_files import (
    BOOKS_FEED,
    FEEDS,
    RATINGS_FEED,
    USERS_FEED,
    Feed,
    split_lines,
)

_PAIR_OUTCOMES = ("sparse_user", "sparse_book", "kept")
_VALIDATORS_BY_FEED = {
    RATINGS_FEED: validity.is_valid_rating,
    USERS_FEED: validity.is_valid_user,
    BOOKS_FEED: validity.is_valid_book,
}


def _validate_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    has_invalid_number = F.lit(False)
    for col_name, parsed_value in feed.numbers().items():
        has_invalid_number |= F.col(col_name).isNotNull() & parsed_value.isNull()
    parsed_lines = split_lines(lines, feed).withColumns(
        {"bad_number": has_invalid_number, **feed.numbers()}
    )
    return parsed_lines.select(
        *lines.columns,
        (count_fields(F.col("line_text")) != len(feed.types)).alias("wrong_width"),
        "bad_number",
        (~_VALIDATORS_BY_FEED[feed]()).alias("rejected"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return every input data line with three flags: ``wrong_width``, ``bad_number`` and ``rejected``."""
    return union_all(_validate_feed(lines, feed) for feed in FEEDS)


def audit_files(lines: DataFrame) -> DataFrame:
    """Count the data lines in each input file, in total and for each ``validate_lines`` flag."""
    files = lines.filter(F.col("feed").isin([feed.name for feed in FEEDS])).select(
        "file_name", "feed"
    )
    line_counts = (
        validate_lines(lines)
        .groupBy("file_name", "feed")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if("wrong_width").alias("wrong_width"),
            F.count_if("bad_number").alias("bad_numbers"),
            F.count_if("rejected").alias("rejected"),
        )
    )
    return files.distinct().join(line_counts, ["file_name", "feed"], "left").fillna(0)


def _count_pair_outcomes(ratings: DataFrame, min_interactions: int) -> DataFrame:
    """Count each book's cleaned ratings for each of ``_PAIR_OUTCOMES``."""
    total_count = F.count("*")
    active_user_count = F.count("rating")
    return (
        nullify_sparse_ratings(ratings, "user_id", min_interactions)
        .groupBy("isbn")
        .agg(
            (total_count - active_user_count).alias("sparse_user"),
            F.when(total_count < min_interactions, active_user_count).alias(
                "sparse_book"
            ),
            F.when(total_count >= min_interactions, active_user_count).alias("kept"),
        )
    )


def build_dropped_ratings_report(
    ratings: DataFrame, min_interactions: int = validity.MIN_INTERACTIONS
) -> DataFrame:
    """Report how many raw ratings each cleaning rule drops, in rule order, and how many are kept."""
    rejection_counts = ratings.select(
        validity.rating_rejection_reason().alias("fault")
    ).agg(
        F.count("*").alias("all_rows"),
        *(
            F.count_if(F.col("fault") == reason).alias(reason)
            for reason in validity.RATING_REJECTION_REASONS
        ),
    )
    count_cols = (*validity.RATING_REJECTION_REASONS, *_PAIR_OUTCOMES)
    counts = union_all(
        [
            rejection_counts,
            _count_pair_outcomes(clean_ratings(ratings), min_interactions),
        ]
    )
    totals = counts.agg(
        *(F.sum(col_name).alias(col_name) for col_name in ("all_rows", *count_cols))
    ).fillna(0)
    totals_with_duplicates = totals.withColumn(
        "repeated_pair", F.col("all_rows") - sum(map(F.col, count_cols))
    )
    outcomes = [*validity.RATING_REJECTION_REASONS, "repeated_pair", *_PAIR_OUTCOMES]
    report = totals_with_duplicates.unpivot(
        "all_rows", outcomes, "outcome", "row_count"
    )
    return report.select(
        "outcome", "row_count", F.try_divide("row_count", "all_rows").alias("share")
    )


def _get_known_ids(users: DataFrame, catalog: DataFrame) -> DataFrame:
    return union_sides(
        users.select("user_id").toDF("id"), catalog.select("isbn").toDF("id")
    ).distinct()


def find_orphan_ids(
    ratings: DataFrame, users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the IDs in ``ratings`` that are missing from ``users`` or ``catalog``, with their rating counts."""
    # Avoid an anti join: Spark would push it below the aggregation, where heavy users still skew the data.
    known_ids = _get_known_ids(users, catalog).withColumn("is_known", F.lit(True))
    return (
        count_activity(ratings)
        .join(known_ids, ["side", "id"], "left")
        .filter("is_known IS NULL")
        .drop("is_known")
    )


def find_mistyped_ids(
    ratings: DataFrame, users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return orphan IDs that match exactly one ``known_id`` after normalization and so could be fixed upstream."""
    normalized_id = normalize_id(F.col("id")).alias("bare")
    grouped_ids = _get_known_ids(users, catalog).groupBy("side", normalized_id)
    unambiguous_ids = grouped_ids.agg(
        F.when(F.count("*") == 1, F.min("id")).alias("known_id")
    ).dropna()
    return join_lookup(
        find_orphan_ids(ratings, users, catalog).select("*", normalized_id),
        unambiguous_ids,
        ["side", "bare"],
    ).drop("bare")
