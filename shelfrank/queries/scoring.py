"""Batch scoring and top-k recommendation jobs for all users and books in the stored model."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import factors
from shelfrank.queries.tables import CLEAN_RATINGS_SQL, DOT_PRODUCT_SQL, Tables

ALL_SCORES_SQL = f"SELECT user_id, isbn, {DOT_PRODUCT_SQL} AS als_score FROM user_factors u, item_factors i"

RANKED_BOOKS_SQL = f"""
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY als_score DESC, isbn))::INT AS rank, isbn,
       als_score
FROM ({ALL_SCORES_SQL})
"""


def score_pairs(
    spark: SparkSession, tables_dir: str, cold_start: str = "drop"
) -> DataFrame:
    """Predict every clean rating. Pairs with missing factors are dropped, or score NaN with ``cold_start='nan'``."""
    tables = Tables(spark, tables_dir)
    return factors.score_pairs(tables.clean_ratings(), tables.factors(), cold_start)


PAIR_SCORES_SQL = f"""
SELECT user_id, isbn, rating, {DOT_PRODUCT_SQL} AS prediction
FROM ({CLEAN_RATINGS_SQL}) JOIN user_factors u USING (user_id) JOIN item_factors i USING (isbn)
"""


def recommend_for_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's exact top 10 books by ALS score."""
    return factors.recommend_for_users(Tables(spark, tables_dir).factors())


TOP_BOOKS_SQL = f"SELECT * FROM ({RANKED_BOOKS_SQL}) WHERE rank <= 10"


def approx_recommend_for_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's approximate top 10 books. Use when exact scoring is too expensive."""
    return factors.approx_recommend_for_users(Tables(spark, tables_dir).factors())


def recommend_unread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's top 10 books by ALS score, excluding books they have already rated."""
    tables = Tables(spark, tables_dir)
    return factors.recommend_unread(tables.factors(), tables.read("ratings"))


TOP_UNREAD_BOOKS_SQL = f"""
{RANKED_BOOKS_SQL} ANTI JOIN ({CLEAN_RATINGS_SQL}) USING (user_id, isbn) QUALIFY rank <= 10
"""


def recommend_for_all_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each book's top 10 users by ALS score."""
    return factors.recommend_for_items(Tables(spark, tables_dir).factors())


TOP_USERS_SQL = f"""
SELECT isbn, (row_number() OVER (PARTITION BY isbn ORDER BY als_score DESC, user_id))::INT AS rank, user_id,
       als_score
FROM ({ALL_SCORES_SQL}) QUALIFY rank <= 10
"""


def similar_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each book's 10 nearest neighbours by cosine similarity of item factors."""
    return factors.find_similar_books(Tables(spark, tables_dir).read("item_factors"))


SIMILAR_BOOKS_SQL = f"""
WITH pointed AS (
    SELECT *, sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[])) AS norm
    FROM item_factors WHERE norm > 0
), cosines AS (
    SELECT u.isbn, i.isbn AS similar_isbn, {DOT_PRODUCT_SQL} / (u.norm * i.norm) AS similarity
    FROM pointed u JOIN pointed i ON u.isbn <> i.isbn
)
SELECT isbn,
       (row_number() OVER (PARTITION BY isbn ORDER BY round(similarity, 9) DESC, similar_isbn))::INT AS rank,
       similar_isbn, similarity
FROM cosines QUALIFY rank <= 10
"""
