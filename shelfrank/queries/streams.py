"""Streaming queries over the input tables. Each processes the available data, stops, and returns its stored result.

When rerun with the same ``output_dir``, a stream resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.queries.maintenance import CURRENT_RATINGS_SQL
from shelfrank.queries.tables import DOT_PRODUCT_SQL, NEW_RATINGS_SQL, Tables
from shelfrank.sources.scratch import resolve_output_folder
from shelfrank.streaming.monitoring import (
    DailyBookActivityJob,
    EventValidationJob,
    ModelErrorJob,
)
from shelfrank.streaming.ratings import LatestRatingsJob, PopularBooksJob
from shelfrank.streaming.serving import RecommendationServingJob


def stream_validate_events(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate events, store the valid ones and quarantine the rest with their rejection reason."""
    job = EventValidationJob(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(Tables(spark, tables_dir).stream("rating_events"))


EVENT_STATUS_SQL = """
SELECT DISTINCT event_id, user_id, isbn, rating, withdrawn,
       CASE WHEN user_id IS NULL THEN 'null_user' WHEN isbn IS NULL THEN 'null_isbn'
            WHEN withdrawn THEN 'accepted' WHEN rating IS NULL THEN 'null_rating'
            WHEN rating NOT BETWEEN 0 AND 10 THEN 'out_of_range' ELSE 'accepted' END AS status
FROM rating_events
"""


def stream_latest_ratings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and book, handling late and duplicate events."""
    job = LatestRatingsJob(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(Tables(spark, tables_dir).stream("rating_events"))


def stream_popular_books(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the 20 top-rated books, bootstrapping from the ratings export and then applying events."""
    tables = Tables(spark, tables_dir)
    job = PopularBooksJob(spark, resolve_output_folder(spark, output_dir))
    job.load_export(tables.read("ratings"))
    return job.catch_up(tables.stream("rating_events"))


CURRENT_POPULAR_BOOKS_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg_rating DESC, rating_count DESC, isbn))::INT AS rank, *
FROM (SELECT isbn, sum(rating)::DOUBLE / count(*) AS avg_rating, count(*) AS rating_count
      FROM ({CURRENT_RATINGS_SQL}) GROUP BY isbn HAVING count(*) >= 10)
QUALIFY rank <= 20
"""


def stream_daily_book_activity(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the daily count and mean of new ratings per book to track trends."""
    job = DailyBookActivityJob(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(Tables(spark, tables_dir).stream("rating_events"))


DAILY_BOOK_ACTIVITY_SQL = f"""
SELECT event_time::DATE AS event_date, isbn, count(*) AS rating_count, avg(rating) AS avg_rating
FROM ({NEW_RATINGS_SQL}) GROUP BY ALL
"""


def stream_model_error(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the stored model's daily coverage and prediction error on new ratings, to show when to retrain."""
    tables = Tables(spark, tables_dir)
    job = ModelErrorJob(
        spark, resolve_output_folder(spark, output_dir), tables.factors()
    )
    return job.catch_up(tables.stream("rating_events"))


DAILY_MODEL_ERROR_SQL = f"""
SELECT event_time::DATE AS event_date, count(*) AS rating_count, count(miss) AS scored_count,
       sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae
FROM (SELECT event_time, {DOT_PRODUCT_SQL} - rating AS miss
      FROM ({NEW_RATINGS_SQL}) LEFT JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (isbn))
GROUP BY ALL
"""


def stream_recommend(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve each incoming request exactly once from the stored factors, falling back to popular books."""
    tables = Tables(spark, tables_dir)
    job = RecommendationServingJob(
        spark,
        resolve_output_folder(spark, output_dir),
        tables.factors(),
        tables.book_statistics(),
    )
    return job.catch_up(tables.stream("recommend_requests")).drop("rerank_score")
