"""Feature engineering jobs: user, item and interaction features, and the train/validation/test split."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import cold_start, factors, features, profiling
from shelfrank.operators.splitting import TRAIN, filter_splits
from shelfrank.plans.training import save_splits
from shelfrank.queries.tables import (
    CLEAN_BOOKS_SQL,
    CLEAN_USERS_SQL,
    PROCESSED_RATINGS_SQL,
    SPLIT_RATINGS_SQL,
    Tables,
)
from shelfrank.sources.scratch import materialize, resolve_output_folder

_STATISTICS_SQL = """
count(rating) AS num_ratings, coalesce(avg(rating), 0) AS avg_rating,
coalesce(stddev_samp(rating), 0) AS stddev_rating
"""


def user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build user features: location, age, and rating count, mean and standard deviation."""
    tables = Tables(spark, tables_dir)
    return features.user_features(tables.statistics("user_id"), tables.users())


USER_FEATURES_SQL = f"""
SELECT user_id, location, coalesce(age, 0) AS age, {_STATISTICS_SQL}
FROM ({CLEAN_USERS_SQL}) LEFT JOIN ({PROCESSED_RATINGS_SQL}) USING (user_id)
GROUP BY ALL
"""


def item_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build item features: book metadata, and rating count, mean and standard deviation."""
    tables = Tables(spark, tables_dir)
    return features.item_features(tables.statistics("isbn"), tables.catalog())


ITEM_FEATURES_SQL = f"""
SELECT b.* REPLACE (coalesce(year_of_publication, 2000) AS year_of_publication), {_STATISTICS_SQL}
FROM ({CLEAN_BOOKS_SQL}) b LEFT JOIN ({PROCESSED_RATINGS_SQL}) USING (isbn)
GROUP BY ALL
"""


def interaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each rating's deviation from the user mean and the book mean."""
    tables = Tables(spark, tables_dir)
    ratings = materialize(tables.processed_ratings())
    users = features.user_features(
        features.compute_rating_statistics(ratings, "user_id"), tables.users()
    )
    books = features.item_features(
        features.compute_rating_statistics(ratings, "isbn"), tables.catalog()
    )
    return features.build_interaction_features(ratings, users, books)


INTERACTION_FEATURES_SQL = f"""
SELECT *, rating - user_avg_rating AS rating_diff_user, rating - item_avg_rating AS rating_diff_item
FROM (SELECT *, avg(rating) OVER (PARTITION BY user_id) AS user_avg_rating,
             avg(rating) OVER (PARTITION BY isbn) AS item_avg_rating
      FROM ({PROCESSED_RATINGS_SQL}))
SEMI JOIN readers USING (user_id) SEMI JOIN ({CLEAN_BOOKS_SQL}) USING (isbn)
"""


def split_ratings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the processed ratings 80/10/10 deterministically and save each split separately."""
    return save_splits(
        Tables(spark, tables_dir).processed_ratings(),
        resolve_output_folder(spark, output_dir),
    )


def interaction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return exact rating, user and book counts per split and overall."""
    return profiling.interaction_summary(Tables(spark, tables_dir).split_ratings())


INTERACTION_SUMMARY_SQL = f"""
SELECT part AS split, count(rating) AS rating_count, count(DISTINCT user_id) AS users,
       count(DISTINCT isbn) AS books
FROM unnest(['train', 'validation', 'test', 'all']) AS parts(part)
LEFT JOIN ({SPLIT_RATINGS_SQL}) r ON part IN (r.split, 'all')
GROUP BY part
"""


def assemble_pair_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build re-ranker features by concatenating the stored user and item factors for each rating."""
    tables = Tables(spark, tables_dir)
    return factors.assemble_pair_features(tables.processed_ratings(), tables.factors())


PAIR_FEATURES_SQL = f"""
SELECT user_id, isbn, rating, (u.features || i.features)::DOUBLE[] AS features
FROM ({PROCESSED_RATINGS_SQL}) JOIN user_factors u USING (user_id) JOIN item_factors i USING (isbn)
"""


def ranking_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the size and start offset of each user's learning-to-rank group of training pairs."""
    tables = Tables(spark, tables_dir)
    train = filter_splits(materialize(tables.split_ratings()), TRAIN)
    return features.build_ranking_groups(
        factors.filter_scorable_pairs(train, tables.factors())
    )


RANKING_GROUPS_SQL = f"""
SELECT user_id, count(*) AS group_size,
       (sum(count(*)) OVER (ORDER BY user_id) - count(*))::BIGINT AS group_start
FROM ({SPLIT_RATINGS_SQL}) SEMI JOIN user_factors USING (user_id) SEMI JOIN item_factors USING (isbn)
WHERE split = 'train' GROUP BY user_id
"""


def age_band_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each new user's stated age to an age band and its book keywords."""
    return cold_start.age_band_keywords(
        Tables(spark, tables_dir).read("new_user_requests")
    )


AGE_BAND_KEYWORDS_SQL = """
SELECT request_id, age,
       CASE WHEN age = 0 THEN NULL WHEN age < 18 THEN 1 WHEN age < 30 THEN 2 WHEN age < 50 THEN 3
            WHEN age >= 50 THEN 4 END AS age_band,
       [['Harry Potter', 'Twilight', 'Hunger Games', 'Percy Jackson'], ['Fiction', 'Romance', 'Mystery'],
        ['Thriller', 'Biography', 'History'], ['Classic', 'Literature', 'Historical']][age_band] AS keywords
FROM new_user_requests
"""
