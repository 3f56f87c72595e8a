"""Train, validation and test splits for ratings."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.config import SplitConfig
from shelfrank.operators.joins import union_all

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
HELD_OUT = (VALIDATION, TEST)
SPLITS = (TRAIN, *HELD_OUT)


def _split_at_random(ratings: DataFrame, config: SplitConfig) -> DataFrame:
    fractions = (
        config.train,
        config.validation,
        max(0, 1 - config.train - config.validation),
    )
    split_dfs = ratings.randomSplit(
        [float(fraction) for fraction in fractions], config.seed
    )
    return union_all(
        df.withColumn("split", F.lit(split)) for split, df in zip(SPLITS, split_dfs)
    )


def _split_by_hash(ratings: DataFrame, config: SplitConfig) -> DataFrame:
    hash_prefix = F.substring(
        F.md5(F.concat_ws("|", F.lit(str(config.seed)), "user_id", "isbn")), 1, 8
    )

    def is_in_fraction(fraction: float) -> Column:
        # Fixed-width hex strings have the same lexicographic and numeric order.
        return hash_prefix <= f"{ceil(fraction * 16**8) - 1:08x}"

    split = F.when(is_in_fraction(config.train), TRAIN).when(
        is_in_fraction(config.train + config.validation), VALIDATION
    )
    return ratings.withColumn("split", split.otherwise(TEST))


def with_split(ratings: DataFrame, config: SplitConfig = SplitConfig()) -> DataFrame:
    """Assign each user-book pair to a ``split``.

    By default, the split is derived from a hash of the seed and the pair. Assignments then stay stable when the
    partitioning changes or new ratings arrive, so held-out ratings never leak into training.
    """
    return (
        _split_by_hash(ratings, config)
        if config.stable
        else _split_at_random(ratings, config)
    )


def filter_splits(ratings: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits."""
    return ratings.filter(F.col("split").isin(*splits))
