"""Access to the input tables and the derived datasets shared by most jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import cleaning
from shelfrank.operators.factors import Factors
from shelfrank.operators.features import compute_filtered_statistics
from shelfrank.operators.popularity import as_book_statistics
from shelfrank.operators.splitting import with_split
from shelfrank.sources import schemas
from shelfrank.sources.parquet import stream_parquet
from shelfrank.sources.storage import join_path


@dataclass(frozen=True)
class Tables:
    """Reads the input tables in ``folder``, each a Parquet file or directory named '<name>.parquet'."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self._path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        return stream_parquet(self.spark, self._path(name), schemas.TABLES[name])

    def clean_ratings(self) -> DataFrame:
        """Return valid ratings, deduplicated by user and book."""
        return cleaning.clean_ratings(self.read("ratings"))

    def processed_ratings(self) -> DataFrame:
        """Return the cleaned ratings used for modelling, excluding users and books with too few interactions."""
        return cleaning.filter_min_interactions(self.clean_ratings())

    def split_ratings(self) -> DataFrame:
        """Return the processed ratings with a ``split`` column."""
        return with_split(self.processed_ratings())

    def statistics(self, key: str) -> DataFrame:
        """Return the count, mean and spread of the processed ratings per user or book (``key``)."""
        return compute_filtered_statistics(self.clean_ratings(), key)

    def book_statistics(self) -> DataFrame:
        """Return the mean and count of the processed ratings per book."""
        return as_book_statistics(self.statistics("isbn"))

    def users(self) -> DataFrame:
        """Return one cleaned row per user."""
        return cleaning.clean_users(self.read("readers"))

    def catalog(self) -> DataFrame:
        """Return one cleaned row per book."""
        return cleaning.clean_books(self.read("books"))

    def factors(self) -> Factors:
        """Return the stored model's user and item factors."""
        return Factors(self.read("user_factors"), self.read("item_factors"))


VALID_RATING_SQL = (
    "user_id IS NOT NULL AND isbn IS NOT NULL AND rating BETWEEN 0 AND 10"
)

CLEAN_RATINGS_SQL = f"""
SELECT user_id, isbn, max(rating) AS rating FROM ratings WHERE {VALID_RATING_SQL} GROUP BY user_id, isbn
"""

PROCESSED_RATINGS_SQL = f"""
SELECT * FROM ({CLEAN_RATINGS_SQL})
QUALIFY count(*) OVER (PARTITION BY user_id) >= 5 AND count(*) OVER (PARTITION BY isbn) >= 5
"""

SPLIT_RATINGS_SQL = f"""
SELECT user_id, isbn, rating,
       CASE WHEN draw < 0.8 THEN 'train' WHEN draw < 0.9 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, ('0x' || md5('42|' || user_id || '|' || isbn)[:8])::BIGINT / 4294967296 AS draw
      FROM ({PROCESSED_RATINGS_SQL}))
"""

BOOK_STATISTICS_SQL = f"""
SELECT isbn, sum(rating)::DOUBLE / count(*) AS avg_rating, count(*) AS rating_count
FROM ({PROCESSED_RATINGS_SQL}) GROUP BY isbn
"""

VALID_USER_COLUMNS_SQL = (
    "user_id, location, CASE WHEN age BETWEEN 5 AND 120 THEN age END AS age"
)

CLEAN_USERS_SQL = f"""
SELECT * FROM (SELECT {VALID_USER_COLUMNS_SQL} FROM readers WHERE user_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY location DESC NULLS LAST, age DESC NULLS LAST) = 1
"""

VALID_BOOK_COLUMNS_SQL = """
isbn, trim(book_title, ' ') AS book_title, trim(book_author, ' ') AS book_author,
[y FOR y IN [try_cast(regexp_replace(year_of_publication, '[^0-9]', '', 'g') AS INT)]
   IF y BETWEEN 1800 AND 2030][1] AS year_of_publication,
publisher, image_url_s, image_url_m, image_url_l
"""

CLEAN_BOOKS_SQL = f"""
SELECT * FROM (SELECT {VALID_BOOK_COLUMNS_SQL} FROM books WHERE isbn IS NOT NULL AND book_title IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY isbn
    ORDER BY book_title DESC NULLS LAST, book_author DESC NULLS LAST, year_of_publication DESC NULLS LAST,
             publisher DESC NULLS LAST, image_url_s DESC NULLS LAST, image_url_m DESC NULLS LAST,
             image_url_l DESC NULLS LAST) = 1
"""

BOOK_DETAILS_SQL = f"""
SELECT isbn, book_title AS title, book_author AS author, year_of_publication AS year, publisher,
       image_url_m AS image_url
FROM ({CLEAN_BOOKS_SQL})
"""

DOT_PRODUCT_SQL = "list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])"

NEW_RATINGS_SQL = (
    f"SELECT DISTINCT * FROM rating_events WHERE {VALID_RATING_SQL} AND NOT withdrawn"
)

LATEST_EVENTS_SQL = """
SELECT * FROM rating_events
WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND (withdrawn OR rating BETWEEN 0 AND 10)
QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY event_time DESC, event_id DESC) = 1
"""

LATEST_RATINGS_SQL = f"SELECT user_id, isbn, rating, event_id FROM ({LATEST_EVENTS_SQL}) WHERE NOT withdrawn"
