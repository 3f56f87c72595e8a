"""Diagnostic reports that evaluate a model against another model, baselines and later ratings."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.demographics import age_band
from shelfrank.functions.validity import MAX_RATING, MIN_RATING
from shelfrank.operators import metrics
from shelfrank.operators.factors import Factors, recommend_for_users
from shelfrank.operators.joins import join_lookup, add_missing_labels
from shelfrank.operators.popularity import book_statistics, get_popular_books
from shelfrank.operators.splitting import HELD_OUT, TRAIN, filter_splits
from shelfrank.sources.schemas import PAIR_KEYS
from shelfrank.sources.scratch import materialize

# Two NDCG values that differ by no more than this count as equal.
NDCG_TOLERANCE = 1e-9
UNKNOWN_AGE_BAND = 0


def compare_models(
    predictions: DataFrame, baseline: str, challenger: str, k: int = 10
) -> DataFrame:
    """Compare mean NDCG per split on pairs scored by both models, and count users who improve or regress."""
    model_predictions = metrics.filter_finite_predictions(predictions).filter(
        F.col("model_name").isin(baseline, challenger)
    )
    model_count = F.count("*").over(Window.partitionBy("split", *PAIR_KEYS))
    common_pairs = materialize(
        model_predictions.withColumn("models", model_count).filter("models = 2")
    )
    ranking_metrics = metrics.ranking_quality(
        common_pairs, ["split", "model_name"], [k]
    )

    def get_ndcg(model_name: str):
        return F.max(F.when(F.col("model_name") == model_name, F.col("ndcg")))

    user_metrics = ranking_metrics.groupBy("split", "user_id").agg(
        F.max("pairs").alias("pairs"),
        get_ndcg(baseline).alias("before"),
        get_ndcg(challenger).alias("after"),
    )
    ndcg_delta = F.col("after") - F.col("before")
    return user_metrics.groupBy("split").agg(
        F.sum("pairs").alias("pairs"),
        F.count("*").alias("users"),
        F.avg("before").alias(f"{baseline}_ndcg"),
        F.avg("after").alias(f"{challenger}_ndcg"),
        F.count_if(ndcg_delta > NDCG_TOLERANCE).alias("users_better"),
        F.count_if(ndcg_delta < -NDCG_TOLERANCE).alias("users_worse"),
    )


def compute_error_by_age_band(
    predictions: DataFrame, users: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE and MAE per age band of the cleaned ``users``. Users of unknown age fall in band 0."""
    age_bands = users.select("user_id", age_band(F.col("age")).alias("age_band"))
    predictions_with_band = join_lookup(
        metrics.filter_finite_predictions(predictions), age_bands, "user_id", "left"
    )
    errors = (
        predictions_with_band.fillna({"age_band": UNKNOWN_AGE_BAND})
        .groupBy(*group_cols, "age_band")
        .agg(
            F.count_distinct("user_id").alias("users"), *metrics.regression_aggregates()
        )
    )
    return errors.select(*group_cols, "age_band", "pairs", "users", "rmse", "mae")


def compute_calibration(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Bin predictions by the nearest value on the rating scale and compute each bin's mean actual rating."""
    clipped_prediction = F.greatest(
        F.lit(MIN_RATING), F.least("prediction", F.lit(MAX_RATING))
    )
    bins = metrics.filter_finite_predictions(predictions).groupBy(
        *group_cols, F.floor(clipped_prediction + 0.5).cast("int").alias("predicted")
    )
    return bins.agg(
        F.count("*").alias("pairs"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("rating").alias("mean_rating"),
    )


def compute_mean_baseline_errors(split_ratings: DataFrame) -> DataFrame:
    """Compute held-out errors for baselines that predict the global, user or item training mean."""
    train = filter_splits(split_ratings, TRAIN)
    global_mean = F.lit(train.agg(F.avg("rating")).first()[0]).cast("double")
    wide_predictions = filter_splits(split_ratings, *HELD_OUT).withColumn(
        "global_mean", global_mean
    )
    for key, baseline in (("user_id", "user_mean"), ("isbn", "item_mean")):
        means = train.groupBy(key).agg(F.avg("rating").alias(baseline))
        wide_predictions = join_lookup(wide_predictions, means, key, "left").withColumn(
            baseline, F.coalesce(baseline, "global_mean")
        )
    baselines = ["global_mean", "user_mean", "item_mean"]
    predictions = wide_predictions.unpivot(
        ["split", "rating"], baselines, "baseline", "prediction"
    )
    errors = metrics.compute_regression_metrics(predictions, ["baseline", "split"])
    return errors.select("baseline", "split", "pairs", "rmse", "mae")


def compute_popular_baseline_metrics(
    split_ratings: DataFrame, k_values: Sequence[int] = metrics.K_VALUES
) -> DataFrame:
    """Evaluate the training split's most popular books against the books users liked in each held-out split."""
    popular_books = get_popular_books(
        book_statistics(filter_splits(split_ratings, TRAIN)), max(k_values)
    )
    held_out = filter_splits(split_ratings, *HELD_OUT)
    ranked_ratings = join_lookup(held_out, popular_books.select("isbn", "rank"), "isbn")
    mean_metrics = metrics.aggregate_ranking_metrics(
        metrics.compute_list_metrics(ranked_ratings, held_out, ["split"], k_values),
        ["split"],
    )
    split_labels, k_labels = zip(*product(HELD_OUT, k_values))
    return add_missing_labels(
        mean_metrics.drop("pairs", "mean_ndcg"), split=split_labels, k=k_labels
    )


def compute_full_catalog_ranking_metrics(
    factors: Factors,
    later_ratings: DataFrame,
    k_values: Sequence[int] = metrics.K_VALUES,
) -> DataFrame:
    """Evaluate full-catalog recommendations against later ratings from the model's users."""
    ratings = materialize(
        join_lookup(later_ratings, factors.users, "user_id", "left_semi")
    )
    eval_users = factors.users.join(ratings.select("user_id").distinct(), "user_id")
    recommendations = recommend_for_users(
        replace(factors, users=eval_users), max(k_values)
    )
    mean_metrics = metrics.aggregate_ranking_metrics(
        metrics.compute_list_metrics(
            recommendations.join(ratings, PAIR_KEYS), ratings, cuts=k_values
        )
    )
    return add_missing_labels(mean_metrics.drop("pairs"), k=k_values)
