"""Cleaning jobs for ratings, users and books, plus reports on dropped rows, orphan IDs and graph connectivity."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import auditing, cleaning, graph, profiling
from shelfrank.queries.tables import (
    CLEAN_RATINGS_SQL,
    PROCESSED_RATINGS_SQL,
    VALID_RATING_SQL,
    Tables,
)


def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return ratings with non-null IDs and a value from 0 to 10, keeping the highest per user-book pair."""
    return Tables(spark, tables_dir).clean_ratings()


def clean_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate users and set out-of-range ages to null."""
    return Tables(spark, tables_dir).users()


def clean_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate books by ISBN, trim the title and author, and cast the year to a number."""
    return Tables(spark, tables_dir).catalog()


def filter_min_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep clean ratings whose user and book each have at least five ratings before filtering."""
    return Tables(spark, tables_dir).processed_ratings()


def filter_k_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter clean ratings iteratively until every remaining user and book has at least five ratings."""
    return graph.filter_k_core(Tables(spark, tables_dir).clean_ratings())


FIVE_CORE_SQL = f"""
WITH RECURSIVE peeling AS (
    SELECT *, false AS settled FROM ({CLEAN_RATINGS_SQL})
    UNION ALL
    SELECT user_id, isbn, rating, bool_and(stays) OVER ()
    FROM (SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY isbn)) >= 5 AS stays
          FROM peeling WHERE NOT settled)
    QUALIFY stays
)
SELECT user_id, isbn, rating FROM peeling WHERE settled
"""


def activity_threshold_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the ratings, users and books retained at minimum-interaction thresholds from 1 to 20."""
    return profiling.compute_threshold_tradeoff(
        Tables(spark, tables_dir).clean_ratings()
    )


THRESHOLD_TRADEOFF_SQL = f"""
WITH counted AS (
    SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY isbn)) AS weaker_side
    FROM ({CLEAN_RATINGS_SQL})
)
SELECT minimum, count(rating) AS rating_count, count(DISTINCT user_id) AS users, count(DISTINCT isbn) AS books,
       rating_count / nullif(users * books, 0) AS density
FROM unnest([1, 2, 3, 5, 10, 20]) AS minimums(minimum) LEFT JOIN counted ON weaker_side >= minimum GROUP BY minimum
"""


def rating_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the raw ratings dropped by each cleaning rule and those retained for training."""
    return auditing.build_dropped_ratings_report(
        Tables(spark, tables_dir).read("ratings")
    )


RATING_LOSS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, isbn, {VALID_RATING_SQL}) = 1 AS is_first,
           (is_first AND {VALID_RATING_SQL}) IS TRUE AS is_clean
    FROM ratings
), outcomes AS (
    SELECT CASE WHEN user_id IS NULL THEN 'null_user' WHEN isbn IS NULL THEN 'null_isbn'
                WHEN rating IS NULL THEN 'null_rating' WHEN rating NOT BETWEEN 0 AND 10 THEN 'out_of_range'
                WHEN NOT is_first THEN 'repeated_pair'
                WHEN count_if(is_clean) OVER (PARTITION BY user_id) < 5 THEN 'sparse_user'
                WHEN count_if(is_clean) OVER (PARTITION BY isbn) < 5 THEN 'sparse_book'
                ELSE 'kept' END AS found
    FROM numbered
)
SELECT outcome, count(found) AS row_count, count(found) / nullif((SELECT count(*) FROM ratings), 0) AS share
FROM unnest(['null_user', 'null_isbn', 'null_rating', 'out_of_range', 'repeated_pair', 'sparse_user',
             'sparse_book', 'kept']) AS expected(outcome)
LEFT JOIN outcomes ON found = outcome
GROUP BY outcome
"""


def _read_valid_users_and_books(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return cleaning.valid_users(tables.read("readers")), cleaning.valid_books(
        tables.read("books")
    )


def orphan_rating_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find IDs in the processed ratings that are missing from the user table or catalog and cannot be enriched."""
    tables = Tables(spark, tables_dir)
    return auditing.find_orphan_ids(
        tables.processed_ratings(), *_read_valid_users_and_books(tables)
    )


ORPHAN_IDS_SQL = f"""
WITH processed AS ({PROCESSED_RATINGS_SQL})
SELECT 'user' AS side, user_id AS id, count(*) AS rating_count
FROM processed ANTI JOIN readers USING (user_id) GROUP BY user_id
UNION ALL
SELECT 'item', isbn, count(*)
FROM processed ANTI JOIN (SELECT isbn FROM books WHERE book_title IS NOT NULL) USING (isbn) GROUP BY isbn
"""


def mistyped_rating_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find unknown IDs that match a known ID after normalization, and count the clean ratings affected."""
    tables = Tables(spark, tables_dir)
    return auditing.find_mistyped_ids(
        tables.clean_ratings(), *_read_valid_users_and_books(tables)
    )


_NORMALIZED_ID_SQL = r"""ltrim(replace(regexp_replace(id, '[ \t''"-]', '', 'g'), 'x', 'X'), '0') AS bare"""

MISTYPED_IDS_SQL = f"""
WITH known AS (
    SELECT *, {_NORMALIZED_ID_SQL}
    FROM (SELECT 'user' AS side, user_id AS id FROM readers
          UNION SELECT 'item', isbn FROM books WHERE book_title IS NOT NULL)
    WHERE bare <> '' QUALIFY count(*) OVER (PARTITION BY side, bare) = 1
), rated AS (
    SELECT *, {_NORMALIZED_ID_SQL}
    FROM (SELECT unnest(['user', 'item']) AS side, unnest([user_id, isbn]) AS id FROM ({CLEAN_RATINGS_SQL}))
)
SELECT side, rated.id, count(*) AS rating_count, known.id AS known_id
FROM rated JOIN known USING (side, bare) WHERE rated.id <> known.id GROUP BY ALL
"""


def rating_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each user and book with its connected component. Scores are not comparable across components."""
    return graph.connected_components(Tables(spark, tables_dir).processed_ratings())
