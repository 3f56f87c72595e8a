"""Group editions with the same title and author into works, and pool their ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import join_lookup
from shelfrank.sources.scratch import materialize


def _normalize_text(col_name: str) -> Column:
    """Lowercase the text, collapse runs of spaces, tabs and non-breaking spaces to one space, and trim it."""
    return F.trim(F.regexp_replace(F.lower(col_name), "[ \t ]+", " "))


def group_editions(catalog: DataFrame) -> DataFrame:
    """Map each cleaned catalog ``isbn`` to its work's smallest ISBN (``work_isbn``) and count of ``editions``.

    Matching ignores case and spacing, but not accents or punctuation. A book missing a title or author is its own work.
    """
    books = catalog.select(
        "isbn",
        _normalize_text("book_title").alias("title"),
        _normalize_text("book_author").alias("author"),
    )
    grouped_books = books.filter("title != '' AND author != ''").groupBy(
        "title", "author"
    )
    works = grouped_books.agg(
        F.min("isbn").alias("work_isbn"), F.count("*").alias("editions")
    ).filter("editions > 1")
    return join_lookup(books, works, ["title", "author"], "left").select(
        "isbn",
        F.coalesce("work_isbn", "isbn").alias("work_isbn"),
        F.coalesce("editions", F.lit(1)).alias("editions"),
    )


def with_pooled_ratings(editions: DataFrame, clean_ratings: DataFrame) -> DataFrame:
    """Add each work's ``rating_count`` and ``avg_rating``, both 0 for unrated works.

    A user who rated several editions is counted once, using their highest rating.
    """
    editions = materialize(editions)
    work_ratings = join_lookup(
        clean_ratings, editions.select("isbn", "work_isbn"), "isbn"
    )
    deduplicated_ratings = work_ratings.groupBy("work_isbn", "user_id").agg(
        F.max("rating").alias("rating")
    )
    work_stats = deduplicated_ratings.groupBy("work_isbn").agg(
        F.count("*").alias("rating_count"), F.avg("rating").alias("avg_rating")
    )
    return join_lookup(editions, work_stats, "work_isbn", "left").fillna(
        0, ["rating_count", "avg_rating"]
    )
