"""Top-rated books overall, per demographic segment and per user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.demographics import segments
from shelfrank.operators.catalog import DETAILS, catalog_for, with_details
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.ranking import first_n, top_k
from shelfrank.sources.scratch import materialize

# With fewer ratings than this, a book's mean rating is too unreliable to rank it.
MIN_RATINGS = 10
DEFAULT_TOP_N = 20
HISTORY_LENGTH = 10

# Requests for more books than this are first capped at the number of available books.
_UNCHECKED_LENGTH = 1_000


def popularity_order() -> list[Column]:
    """Return the popularity sort keys: descending mean rating, with rating count as the tiebreaker."""
    return [-F.col("avg_rating"), -F.col("rating_count")]


def book_statistics(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``avg_rating`` and ``rating_count`` for each rated book, optionally grouped by ``group_cols``."""
    by_book = ratings.groupBy(*group_cols, "isbn")
    return by_book.agg(
        F.avg("rating").alias("avg_rating"), F.count("*").alias("rating_count")
    )


def as_book_statistics(statistics: DataFrame) -> DataFrame:
    """Convert per-book ``num_ratings`` and ``avg_rating`` to the ``book_statistics`` schema."""
    return statistics.select(
        "isbn", "avg_rating", F.col("num_ratings").alias("rating_count")
    )


def filter_eligible_books(
    statistics: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the books that have enough ratings to be listed as popular."""
    return statistics.filter(F.col("rating_count") >= min_ratings)


def get_popular_books(
    statistics: DataFrame, n: int = DEFAULT_TOP_N, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the ``n`` top-rated books that have at least ``min_ratings`` ratings, with their ``rank``."""
    return first_n(
        filter_eligible_books(statistics, min_ratings), [*popularity_order(), "isbn"], n
    )


def describe(popular: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich the popular books with catalog details for display."""
    popular = materialize(popular)
    enriched = with_details(popular, catalog_for(popular, catalog))
    return enriched.select("rank", "isbn", *DETAILS, "avg_rating", "rating_count")


def build_popular_lists(requests: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return the ``top_n`` most popular books for each row of ``requests``.

    Each request is exploded into one row per rank and joined to the popularity ranking. The cost scales with
    the output size, so any list length is supported.
    """
    max_length = requests.agg(F.max("top_n")).first()[0] or 0
    ranking = get_popular_books(statistics, max_length)
    length = F.col("top_n")
    if max_length > _UNCHECKED_LENGTH:
        ranking = materialize(ranking)
        length = F.least(length, F.lit(max(ranking.count(), 1)))
    return join_lookup(
        requests.withColumn("rank", F.explode(F.sequence(F.lit(1), length))),
        ranking,
        "rank",
    )


def popular_by_demographic(
    ratings: DataFrame, users: DataFrame, n: int = 10, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the top-rated books for each age band and each country."""
    segment_cols = segments()
    enriched = join_lookup(
        ratings,
        users.withColumns(segment_cols).select("user_id", *segment_cols),
        "user_id",
    )
    segmented = enriched.unpivot(
        ["isbn", "rating"], list(segment_cols), "kind", "segment"
    ).dropna()
    books = filter_eligible_books(
        book_statistics(segmented, "kind", "segment"), min_ratings
    )
    ranked = top_k(books, ["kind", "segment"], [*popularity_order(), "isbn"], n)
    return ranked.select(
        "kind", "segment", "rank", "isbn", "avg_rating", "rating_count"
    )


def user_history(
    requests: DataFrame, ratings: DataFrame, catalog: DataFrame, n: int = HISTORY_LENGTH
) -> DataFrame:
    """Return each requesting user's ``n`` highest-rated books. Users without ratings produce no rows."""
    # Spark would push an ID filter or a semi join into one consumer of the cleaning shuffle, running it twice.
    requesters = requests.select(
        F.nullif("user_id", F.lit("")).alias("user_id")
    ).distinct()
    user_ratings = join_lookup(ratings, requesters, "user_id")
    top_rated = top_k(user_ratings, ["user_id"], [F.desc("rating"), "isbn"], n)
    return with_details(top_rated, catalog).select(
        "user_id",
        "rank",
        "isbn",
        "title",
        "author",
        F.col("rating").cast("double"),
        "image_url",
    )
