"""Jobs that find related books without a trained model."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import co_liking, editions
from shelfrank.queries.tables import (
    CLEAN_BOOKS_SQL,
    CLEAN_RATINGS_SQL,
    PROCESSED_RATINGS_SQL,
    Tables,
)


def readers_also_liked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 co-liked books for each book, ranked by cosine similarity of user likes."""
    return co_liking.get_co_liked_books(Tables(spark, tables_dir).processed_ratings())


CO_LIKED_BOOKS_SQL = f"""
WITH likes AS (
    SELECT user_id, isbn, count(*) OVER (PARTITION BY isbn) AS admirers FROM ({PROCESSED_RATINGS_SQL}) WHERE rating >= 4
), neighbours AS (
    SELECT a.isbn, b.isbn AS other_isbn, count(*) AS shared_users,
           count(*) / sqrt(a.admirers * b.admirers) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.isbn != b.isbn
    GROUP BY a.isbn, b.isbn, a.admirers, b.admirers HAVING count(*) >= 2
)
SELECT isbn, (row_number() OVER (PARTITION BY isbn ORDER BY round(similarity, 9) DESC, other_isbn))::INT AS rank,
       other_isbn, shared_users, similarity
FROM neighbours QUALIFY rank <= 10
"""


def group_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each edition to its canonical work and attach rating statistics pooled across that work's editions."""
    tables = Tables(spark, tables_dir)
    return editions.with_pooled_ratings(
        editions.group_editions(tables.catalog()), tables.clean_ratings()
    )


EDITIONS_SQL = rf"""
WITH names AS (
    SELECT isbn, trim(regexp_replace(lower(book_title), '[ \t\xA0]+', ' ', 'g'), ' ') AS title,
           trim(regexp_replace(lower(book_author), '[ \t\xA0]+', ' ', 'g'), ' ') AS author
    FROM ({CLEAN_BOOKS_SQL})
), works AS (
    SELECT isbn, min(isbn) OVER same AS work_isbn, count(*) OVER same AS editions FROM names
    WINDOW same AS (PARTITION BY title, author, CASE WHEN title != '' AND author != '' THEN NULL ELSE isbn END)
), pooled AS (
    SELECT work_isbn, count(*) AS rating_count, avg(rating) AS avg_rating
    FROM (SELECT work_isbn, max(rating) AS rating FROM ({CLEAN_RATINGS_SQL}) JOIN works USING (isbn)
          GROUP BY work_isbn, user_id)
    GROUP BY work_isbn
)
SELECT isbn, work_isbn, editions, coalesce(rating_count, 0) AS rating_count, coalesce(avg_rating, 0) AS avg_rating
FROM works LEFT JOIN pooled USING (work_isbn)
"""
