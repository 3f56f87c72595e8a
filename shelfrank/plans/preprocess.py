"""Preprocessing of the three raw exports into the tables used for training and serving."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfrank.concurrency import run_in_parallel
from shelfrank.config import CleaningConfig, RawFiles
from shelfrank.operators import cleaning, features, profiling
from shelfrank.operators.indexing import IdIndex
from shelfrank.plans import layout
from shelfrank.plans.dictionaries import load_dictionaries, save_dictionaries
from shelfrank.sources.csv_files import BOOKS_FEED, RATINGS_FEED, USERS_FEED, read_csv
from shelfrank.sources.parquet import read_parquet, write_parquet
from shelfrank.sources.schemas import CLEAN_BOOKS, ITEM, USER
from shelfrank.sources.scratch import materialize, scratch_scope
from shelfrank.sources.storage import join_path

log = logging.getLogger(__name__)


def _clean_and_filter_ratings(
    raw_ratings: DataFrame, config: CleaningConfig
) -> DataFrame:
    cleaned = cleaning.clean_ratings(raw_ratings, config.min_rating, config.max_rating)
    return cleaning.filter_min_interactions(
        cleaned, config.min_user_ratings, config.min_book_ratings
    )


def save_ratings(
    raw_ratings: DataFrame, data_dir: str, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Clean, filter and index the ratings, save them with both ID dictionaries, and return the saved ratings."""
    with scratch_scope(raw_ratings.sparkSession):
        processed = materialize(_clean_and_filter_ratings(raw_ratings, config))
        index = save_dictionaries(IdIndex.build(processed), data_dir)
        return write_parquet(
            index.encode(processed), join_path(data_dir, layout.RATINGS)
        )


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved indexed ratings."""
    return read_parquet(
        spark, join_path(data_dir, layout.RATINGS), layout.RATINGS_SCHEMA
    )


def save_catalog(raw_books: DataFrame, data_dir: str) -> DataFrame:
    """Save the clean catalog for serving. Unlike in the book features, missing years are not imputed."""
    return write_parquet(
        cleaning.clean_books(raw_books), join_path(data_dir, layout.CATALOG)
    )


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved clean catalog."""
    return read_parquet(spark, join_path(data_dir, layout.CATALOG), CLEAN_BOOKS)


def save_book_statistics(ratings: DataFrame, data_dir: str) -> DataFrame:
    """Save statistics for all rated books, including those not in the catalog, so serving avoids a full ratings scan."""
    return write_parquet(
        features.compute_rating_statistics(ratings, ITEM.key),
        join_path(data_dir, layout.BOOK_STATISTICS),
    )


def load_book_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved statistics of the rated books."""
    return read_parquet(
        spark,
        join_path(data_dir, layout.BOOK_STATISTICS),
        layout.BOOK_STATISTICS_SCHEMA,
    )


def _save_user_features(
    ratings: DataFrame, raw_users: DataFrame, data_dir: str
) -> None:
    users = features.user_features(
        features.compute_rating_statistics(ratings, USER.key),
        cleaning.clean_users(raw_users),
    )
    write_parquet(users, join_path(data_dir, layout.USERS))


def _save_book_features(ratings: DataFrame, catalog: DataFrame, data_dir: str) -> None:
    books = features.item_features(save_book_statistics(ratings, data_dir), catalog)
    write_parquet(books, join_path(data_dir, layout.BOOKS))


def _read_exports(
    spark: SparkSession, raw_dir: str, files: RawFiles
) -> dict[str, DataFrame]:
    exports = {
        RATINGS_FEED: files.ratings,
        USERS_FEED: files.users,
        BOOKS_FEED: files.books,
    }
    return {
        f"raw_{feed.name}": read_csv(spark, join_path(raw_dir, name), feed)
        for feed, name in exports.items()
    }


def _get_observed_row_count(observation: Observation, export: DataFrame) -> int:
    """Return the row count observed while reading an export.

    If no rows were valid, Spark prunes the observed step along with its metrics, so fall back to ``count()``.
    """
    if observation._jo.getRow().length() == 0:
        return export.count()
    return sum(observation.get.values())


def profile_preprocessing(
    spark: SparkSession,
    raw_dir: str,
    files: RawFiles = RawFiles(),
    config: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Profile the size, schema and null counts of the raw exports and the filtered ratings, and print samples."""
    datasets = _read_exports(spark, raw_dir, files)
    datasets["filtered_ratings"] = materialize(
        _clean_and_filter_ratings(datasets["raw_ratings"], config)
    )
    profiling.show_samples(datasets)
    return profiling.profile_tables(datasets).withColumnRenamed("table_name", "dataset")


def preprocess(
    spark: SparkSession,
    raw_dir: str,
    data_dir: str,
    files: RawFiles = RawFiles(),
    config: CleaningConfig = CleaningConfig(),
) -> dict[str, int]:
    """Write indexed ratings, dictionaries, features, book statistics and the catalog, overwriting existing output.

    Returns the row counts of the exports and the rating, user and book counts after filtering.
    """
    exports = _read_exports(spark, raw_dir, files)
    observations = {name: Observation() for name in exports}
    raw = {
        name: export.observe(observations[name], F.count("*").alias(name))
        for name, export in exports.items()
    }

    ratings, catalog = run_in_parallel(
        spark,
        lambda: save_ratings(raw["raw_ratings"], data_dir, config),
        lambda: save_catalog(raw["raw_books"], data_dir),
    )
    *_, sizes, rating_count = run_in_parallel(
        spark,
        lambda: _save_user_features(ratings, raw["raw_users"], data_dir),
        lambda: _save_book_features(ratings, catalog, data_dir),
        lambda: load_dictionaries(spark, data_dir).sizes,
        ratings.count,
    )
    counts = {
        name: _get_observed_row_count(observation, exports[name])
        for name, observation in observations.items()
    }
    counts |= {"ratings": rating_count, "users": sizes[USER], "books": sizes[ITEM]}
    log.info("preprocessed %s: %s", raw_dir, counts)
    return counts
