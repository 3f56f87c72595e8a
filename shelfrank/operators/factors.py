"""Scoring and top-N recommendations from user and item factors, whose dot product predicts the rating."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.validity import is_valid_rating
from shelfrank.functions.vectors import l2_normalize, dot
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.vector_search import approx_top_matches, top_matches
from shelfrank.sources.schemas import USER, Side
from shelfrank.sources.scratch import materialize_all

DEFAULT_TOP_N = 10
SIMILARITY_DECIMALS = 9


@dataclass(frozen=True)
class Factors:
    """User and item factor tables, each with a key column and a ``features`` vector."""

    users: DataFrame
    items: DataFrame
    user_key: str = "user_id"
    item_key: str = "isbn"

    def of(self, side: Side) -> DataFrame:
        """Return the factor table for ``side``."""
        return self.users if side == USER else self.items

    def materialized(self) -> "Factors":
        """Materialize both tables to avoid recomputation in jobs that read them repeatedly."""
        return Factors(
            *materialize_all(self.users, self.items), self.user_key, self.item_key
        )


def attach_embeddings(
    pairs: DataFrame, factors: Factors, how: str = "inner"
) -> DataFrame:
    """Add ``user_features`` and ``item_features``. Pairs missing either are dropped unless ``how`` is 'left'."""
    users = factors.users.select(
        factors.user_key, F.col("features").alias("user_features")
    )
    items = factors.items.select(
        factors.item_key, F.col("features").alias("item_features")
    )
    return join_lookup(
        join_lookup(pairs, users, factors.user_key, how), items, factors.item_key, how
    )


def filter_scorable_pairs(pairs: DataFrame, factors: Factors) -> DataFrame:
    """Keep pairs that have both embeddings. Only the key columns of the factor tables are read."""
    return attach_embeddings(pairs, factors).select(*pairs.columns)


def pair_features_expr() -> Column:
    """Concatenate the user and item vectors from ``attach_embeddings`` as input to the boosted trees."""
    return (
        F.concat("user_features", "item_features")
        .cast("array<double>")
        .alias("features")
    )


def pair_score_expr() -> Column:
    """Return the dot product of the user and item vectors from ``attach_embeddings``."""
    return dot("user_features", "item_features")


def assemble_pair_features(pairs: DataFrame, factors: Factors) -> DataFrame:
    """Add the concatenated user and item embeddings as ``features``, dropping pairs missing either."""
    return attach_embeddings(pairs, factors).select(
        *pairs.columns, pair_features_expr()
    )


def score_pairs(
    pairs: DataFrame,
    factors: Factors,
    cold_start: str = "drop",
    output_col: str = "prediction",
) -> DataFrame:
    """Add the unclipped dot product as ``output_col``.

    Pairs missing an embedding are dropped, or kept with a NaN score if ``cold_start='nan'``.
    """
    if cold_start not in ("drop", "nan"):
        raise ValueError(f"cold_start must be 'drop' or 'nan', not {cold_start!r}")
    embedded_pairs = attach_embeddings(
        pairs, factors, "inner" if cold_start == "drop" else "left"
    )
    return embedded_pairs.select(
        *pairs.columns,
        F.coalesce(pair_score_expr(), F.lit(float("nan"))).alias(output_col),
    )


def _as_queries(vectors: DataFrame, key: str, num_matches: Column) -> DataFrame:
    return vectors.select(
        F.col(key).alias("query_id"),
        F.col("features").alias("vector"),
        num_matches.alias("wanted"),
    )


def _as_items(vectors: DataFrame, key: str) -> DataFrame:
    return vectors.select(
        F.col(key).alias("item_id"), F.col("features").alias("vector")
    )


def recommend_for_users(
    factors: Factors, n: int | Column = DEFAULT_TOP_N, excluded: DataFrame | None = None
) -> DataFrame:
    """Return each user's top ``n`` books by score, omitting only the pairs in ``excluded``."""
    if excluded is not None:
        excluded = excluded.select(
            F.col("user_id").alias("query_id"), F.col("isbn").alias("item_id")
        )
    users = _as_queries(factors.users, "user_id", F.lit(n))
    books = _as_items(factors.items, "isbn")
    return top_matches(users, books, excluded).toDF(
        "user_id", "rank", "isbn", "als_score"
    )


def recommend_unread(
    factors: Factors, ratings: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each user's top ``n`` books by score, excluding those they already have a valid rating for."""
    return recommend_for_users(factors, n, excluded=ratings.filter(is_valid_rating()))


def approx_recommend_for_users(
    factors: Factors, n: int = DEFAULT_TOP_N, recall: float = 0.95
) -> DataFrame:
    """Return each user's approximate top ``n`` books, searching only a small part of the catalog per user."""
    users = _as_queries(factors.users, "user_id", F.lit(n))
    books = _as_items(factors.items, "isbn")
    return approx_top_matches(users, books, recall).toDF(
        "user_id", "rank", "isbn", "als_score"
    )


def recommend_for_items(factors: Factors, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each book's top ``n`` users by predicted rating."""
    books = _as_queries(factors.items, "isbn", F.lit(n))
    users = _as_items(factors.users, "user_id")
    return top_matches(books, users).toDF("isbn", "rank", "user_id", "als_score")


def find_similar_books(item_factors: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each book's ``n`` nearest neighbours by cosine similarity. Zero vectors have no direction and are skipped."""
    nonzero_factors = item_factors.filter(
        F.exists("features", lambda value: value != 0)
    )
    unit_vectors = nonzero_factors.select(
        "isbn", l2_normalize("features").alias("features")
    )
    self_pairs = item_factors.select(
        F.col("isbn").alias("query_id"), F.col("isbn").alias("item_id")
    )
    matches = top_matches(
        _as_queries(unit_vectors, "isbn", F.lit(n)),
        _as_items(unit_vectors, "isbn"),
        self_pairs,
        SIMILARITY_DECIMALS,
    )
    clipped_matches = matches.withColumn(
        "score", F.expr("greatest(-1D, least(score, 1D))")
    )
    return clipped_matches.toDF("isbn", "rank", "similar_isbn", "similarity")
