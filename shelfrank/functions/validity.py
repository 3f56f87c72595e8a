"""Validation rules for ratings, users, books and events, shared by cleaning, audit and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid rating and age ranges. A rating of 0 means read but not rated.
MIN_RATING = 0
MAX_RATING = 10
MIN_AGE = 5
MAX_AGE = 120

# Users and books with fewer ratings than this are too sparse to train on.
MIN_INTERACTIONS = 5

RATING_REJECTION_REASONS = ("null_user", "null_isbn", "null_rating", "out_of_range")
ACCEPTED = "accepted"


def has_ids() -> Column:
    """Check that both ``user_id`` and ``isbn`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("isbn").isNotNull()


def is_valid_rating(
    min_rating: int = MIN_RATING, max_rating: int = MAX_RATING
) -> Column:
    """Check that a row has both ids and a rating within range."""
    return (
        has_ids()
        & F.col("rating").isNotNull()
        & F.col("rating").between(min_rating, max_rating)
    )


def rating_rejection_reason() -> Column:
    """Return the first matching reason in ``RATING_REJECTION_REASONS``, or null for a valid rating."""
    return (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("isbn").isNull(), "null_isbn")
        .when(F.col("rating").isNull(), "null_rating")
        .when(~F.col("rating").between(MIN_RATING, MAX_RATING), "out_of_range")
    )


def is_valid_user() -> Column:
    """Check that a user row has an id."""
    return F.col("user_id").isNotNull()


def is_valid_book() -> Column:
    """Check that a catalog row has an ISBN and a title."""
    return F.col("isbn").isNotNull() & F.col("book_title").isNotNull()


def valid_age_or_null(age: Column) -> Column:
    """Return the age if it is within the valid range, otherwise null."""
    return F.when(age.between(MIN_AGE, MAX_AGE), age)


def is_valid_event() -> Column:
    """Check that an event is a valid rating or withdrawal. The rating value is ignored for withdrawals."""
    return is_valid_rating() | (has_ids() & F.col("withdrawn"))


def is_valid_rating_upsert() -> Column:
    """Check that an event has a valid rating and is not a withdrawal."""
    return is_valid_rating() & ~F.col("withdrawn")


def event_status() -> Column:
    """Return ``ACCEPTED`` for a valid event, otherwise its first rejection reason."""
    return F.when(is_valid_event(), ACCEPTED).otherwise(rating_rejection_reason())


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))
