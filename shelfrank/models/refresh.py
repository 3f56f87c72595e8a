"""Incremental updates to stored factors, at a much lower cost than full retraining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import AlsConfig
from shelfrank.functions.vectors import vector_size
from shelfrank.models.least_squares import alternate, solve_for_users
from shelfrank.operators.factors import Factors
from shelfrank.operators.joins import join_lookup, union_all
from shelfrank.sources.scratch import materialize

DEFAULT_ITERATIONS = 5


def fold_in_users(
    ratings: DataFrame,
    factors: Factors,
    regularization: float = AlsConfig.regularization,
) -> DataFrame:
    """Compute factors for users missing from the model, using their ratings of books that have factors."""
    new_user_ratings = join_lookup(ratings, factors.users, "user_id", "left_anti")
    usable_ratings = materialize(
        join_lookup(new_user_ratings, factors.items, "isbn", "left_semi")
    )
    config = AlsConfig(rank=vector_size(factors.items), regularization=regularization)
    return solve_for_users(usable_ratings, factors.items, config).select(
        "user_id", "rating_count", "features"
    )


def with_folded_in_users(ratings: DataFrame, factors: Factors) -> Factors:
    """Return ``factors`` with the user factors from ``fold_in_users`` appended."""
    user_dfs = (
        users.select("user_id", "features")
        for users in (factors.users, fold_in_users(ratings, factors))
    )
    return Factors(union_all(user_dfs), factors.items)


def _objective_terms(factors: Factors, iteration: int) -> DataFrame:
    """Return one iteration's error and penalty terms. Errors come from the items, which are solved last."""
    terms = [
        factors.items.select("rating_count", "squared_error", "penalty"),
        factors.users.select("penalty"),
    ]
    return union_all(terms).withColumn("round_no", F.lit(iteration))


def refresh_with_warm_start(
    ratings: DataFrame,
    item_factors: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    regularization: float = AlsConfig.regularization,
) -> tuple[Factors, DataFrame]:
    """Warm-start ALS from stored item factors and return the updated factors and per-iteration error.

    Only ratings of books with stored factors are used. Unrated books keep their existing factors.
    """
    if iterations < 1:
        raise ValueError("a refresh needs at least one sweep")
    usable_ratings = materialize(
        join_lookup(ratings, item_factors.select("isbn"), "isbn")
    )
    config = AlsConfig(
        vector_size(item_factors), iterations, regularization, checkpoint_interval=1
    )
    history = list(alternate(usable_ratings, item_factors, config))

    terms = union_all(
        _objective_terms(factors, iteration)
        for iteration, factors in enumerate(history, start=1)
    )
    report = terms.groupBy("round_no").agg(
        F.sum("rating_count").alias("pairs"),
        F.sqrt(F.sum("squared_error") / F.sum("rating_count")).alias("rmse"),
        (F.sum("squared_error") + F.sum("penalty")).alias("objective"),
    )
    users = history[-1].users.select("user_id", "features")
    items = history[-1].items.select("isbn", "features")
    unrated_items = item_factors.select("isbn", "features").join(
        items, "isbn", "left_anti"
    )
    return Factors(users, items.unionByName(unrated_items)), report
