"""Training, persistence and inference jobs for the factor model and the boosted trees.

Each job first runs any upstream jobs it depends on, in the same folder.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.concurrency import run_in_parallel
from shelfrank.config import LAMBDARANK, AlsConfig, BoosterConfig
from shelfrank.models import refresh
from shelfrank.models.booster import Booster
from shelfrank.models.factor_model import FactorModel
from shelfrank.models.metadata_booster import MetadataBooster, with_metadata
from shelfrank.models.tuning import tune_booster, tune_factor_model
from shelfrank.operators import metrics, recommendation
from shelfrank.operators.factors import (
    Factors,
    assemble_pair_features,
    recommend_for_users,
)
from shelfrank.operators.indexing import union_sides
from shelfrank.operators.numbering import with_row_number
from shelfrank.operators.splitting import HELD_OUT, TRAIN, filter_splits, with_split
from shelfrank.plans import layout, promotion, training
from shelfrank.plans.preprocess import save_book_statistics, save_catalog, save_ratings
from shelfrank.plans.serving import SavedModels
from shelfrank.queries.maintenance import upsert_ratings
from shelfrank.queries.tables import Tables
from shelfrank.sources.parquet import write_parquet
from shelfrank.sources.scratch import (
    materialize,
    materialize_all,
    resolve_output_folder,
)
from shelfrank.sources.storage import join_path

log = logging.getLogger(__name__)

_PREDICTION_COLUMNS = ["user_id", "isbn", "rating", "split", "prediction"]


def train_als(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the processed ratings, fit and save the factor model, and return its held-out metrics."""
    folder = resolve_output_folder(spark, output_dir)
    save_ratings(Tables(spark, tables_dir).read("ratings"), folder)
    return training.train_als(spark, data_dir=folder, model_dir=folder)


def _fit_and_export(spark: SparkSession, folder: str) -> None:
    training.fit_factor_model(spark, data_dir=folder, model_dir=folder)
    training.export_embeddings(
        spark, data_dir=folder, model_dir=folder, embedding_dir=folder
    )


def _train_both_models(spark: SparkSession, folder: str) -> DataFrame:
    _fit_and_export(spark, folder)
    return training.train_reranker(
        spark, data_dir=folder, embedding_dir=folder, model_dir=folder
    )


def export_embeddings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the saved factor model's user and item embedding tables for the reranker, and return their union."""
    folder = resolve_output_folder(spark, output_dir)
    save_ratings(Tables(spark, tables_dir).read("ratings"), folder)
    _fit_and_export(spark, folder)
    embeddings = training.load_embeddings(spark, folder)
    return union_sides(
        embeddings.users.withColumnRenamed("user_id", "id"),
        embeddings.items.withColumnRenamed("isbn", "id"),
    )


def train_reranker(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save boosted trees on the exported embeddings, and return their held-out metrics."""
    folder = resolve_output_folder(spark, output_dir)
    save_ratings(Tables(spark, tables_dir).read("ratings"), folder)
    return _train_both_models(spark, folder)


def recommend(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train both models and serve the requests, falling back to popular books for cold-start users.

    Writes the recommendations, each requester's five favourites and the rejected requests to the 'answers' folder.
    """
    tables = Tables(spark, tables_dir)
    folder = resolve_output_folder(spark, output_dir)
    ratings = save_ratings(tables.read("ratings"), folder)
    run_in_parallel(
        spark,
        lambda: _train_both_models(spark, folder),
        lambda: save_catalog(tables.read("books"), folder),
        lambda: save_book_statistics(ratings, folder),
    )
    responses = SavedModels(spark, data_dir=folder, model_dir=folder).recommend(
        tables.read("recommend_requests")
    )
    return responses.save(join_path(folder, "answers")).recommendations


def _build_indexed_splits(
    spark: SparkSession, tables_dir: str, data_dir: str
) -> DataFrame:
    return with_split(save_ratings(Tables(spark, tables_dir).read("ratings"), data_dir))


def als_predict(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the factor model, then return predictions for every pair it can score."""
    folder = resolve_output_folder(spark, output_dir)
    ratings = _build_indexed_splits(spark, tables_dir, folder)
    model_path = join_path(folder, layout.FACTOR_MODEL)
    FactorModel().fit(filter_splits(ratings, TRAIN)).save(model_path)
    return (
        FactorModel.load(spark, model_path).predict(ratings).select(_PREDICTION_COLUMNS)
    )


def als_fit_implicit(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ALS treating ratings as implicit feedback, and recommend the top ten books per user."""
    folder = resolve_output_folder(spark, output_dir)
    train = filter_splits(_build_indexed_splits(spark, tables_dir, folder), TRAIN)
    FactorModel(AlsConfig(implicit=True)).fit(train).save(
        join_path(folder, layout.FACTOR_MODEL)
    )
    factors = training.load_factors(spark, model_dir=folder)
    return recommend_for_users(factors).withColumnRenamed("als_score", "score")


def tune_als(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune rank and regularisation on the validation split; test and save only the best model."""
    folder = resolve_output_folder(spark, output_dir)
    best_model, trials = tune_factor_model(
        _build_indexed_splits(spark, tables_dir, folder)
    )
    best_model.save(join_path(folder, layout.FACTOR_MODEL))
    return spark.createDataFrame(
        [
            (config.rank, round(100 * config.regularization), *results)
            for config, *results in trials
        ],
        "factor_rank int, reg_percent int, validation_pairs bigint, validation_rmse double, "
        "chosen boolean, test_rmse double",
    )


def _save_current_ratings(spark: SparkSession, tables_dir: str, folder: str) -> None:
    save_ratings(upsert_ratings(spark, tables_dir, folder).drop("event_id"), folder)


def rescore_after_refresh(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the factor model, preprocess again with the events applied, and score the new ratings without retraining."""
    folder = resolve_output_folder(spark, output_dir)
    save_ratings(Tables(spark, tables_dir).read("ratings"), folder)
    training.fit_factor_model(spark, data_dir=folder, model_dir=folder)
    _save_current_ratings(spark, tables_dir, folder)
    return training.score_saved_ratings(spark, data_dir=folder, model_dir=folder)


def retrain_and_promote(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the factor model with the events applied, and promote it only if it outperforms the stored factors."""
    folder = resolve_output_folder(spark, output_dir)
    _save_current_ratings(spark, tables_dir, folder)
    served_model = promotion.ServedModel(
        spark, serving_dir := join_path(folder, "serving")
    )
    if not served_model.versions.numbers():
        served_model.publish(Tables(spark, tables_dir).factors())
    return promotion.retrain_and_promote(
        spark, folder, folder, serving_dir, against=served_model.versions.numbers()[0]
    )


def fold_in_users(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fold in users missing from the stored model without retraining; return one row per user and dimension."""
    tables = Tables(spark, tables_dir)
    new_users = materialize(
        refresh.fold_in_users(tables.clean_ratings(), tables.factors())
    )
    new_factors = new_users.select("user_id", F.col("features").cast("array<float>"))
    write_parquet(
        new_factors,
        join_path(resolve_output_folder(spark, output_dir), "new_user_factors"),
    )
    exploded = new_users.select(
        "*", F.posexplode("features").alias("position", "value")
    )
    return exploded.select(
        "user_id", (F.col("position") + 1).alias("dimension"), "rating_count", "value"
    )


def als_warm_refresh(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run five warm-start ALS iterations on the current ratings, save the factors, and return the error per iteration."""
    tables = Tables(spark, tables_dir)
    factors, report = refresh.refresh_with_warm_start(
        tables.processed_ratings(), tables.read("item_factors")
    )
    training.save_embeddings(factors, resolve_output_folder(spark, output_dir))
    return report


def _build_pair_features(tables: Tables) -> DataFrame:
    return assemble_pair_features(materialize(tables.split_ratings()), tables.factors())


def _fit_and_reload_booster(
    pairs: DataFrame, output_dir: str | None, config: BoosterConfig = BoosterConfig()
) -> Booster:
    """Fit a booster on the training split of ``pairs``, save it, and return the reloaded model."""
    path = join_path(
        resolve_output_folder(pairs.sparkSession, output_dir), layout.RERANKER
    )
    Booster(config).fit(filter_splits(pairs, TRAIN)).save(path)
    return Booster.load(pairs.sparkSession, path)


def booster_predict(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a booster on the stored factors, then score every rated pair with the reloaded model."""
    pairs = _build_pair_features(Tables(spark, tables_dir))
    return (
        _fit_and_reload_booster(pairs, output_dir)
        .predict(pairs)
        .select(_PREDICTION_COLUMNS)
    )


def rerank_candidates(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrieve each request's candidates from the stored factors and rerank them by the saved booster's score."""
    tables = Tables(spark, tables_dir)
    booster = _fit_and_reload_booster(_build_pair_features(tables), output_dir)
    return recommendation.rerank_candidates(
        tables.read("recommend_requests"), tables.factors(), booster.predict
    )


def tune_reranker(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the booster's maximum leaves and depth on the validation split; test and save only the best model."""
    best_model, trials = tune_booster(
        materialize(_build_pair_features(Tables(spark, tables_dir)))
    )
    best_model.save(
        join_path(resolve_output_folder(spark, output_dir), layout.RERANKER)
    )
    return spark.createDataFrame(
        list(map(tuple, trials)),
        "max_leaves int, max_depth int, most_leaves int, deepest int, validation_pairs bigint, "
        "validation_rmse double, validation_ndcg double, chosen boolean, test_rmse double",
    )


def lambdarank_fit(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a booster with the LambdaRank objective, and rank every user's pairs within each split.

    The held-out NDCG is logged and saved alongside the model as 'ranking_quality'.
    """
    folder = resolve_output_folder(spark, output_dir)
    pairs = _build_pair_features(Tables(spark, tables_dir))
    ranker = _fit_and_reload_booster(pairs, folder, BoosterConfig(objective=LAMBDARANK))
    scored = materialize(ranker.predict(pairs).select(_PREDICTION_COLUMNS))

    ranking_metrics = metrics.aggregate_ranking_metrics(
        metrics.ranking_quality(filter_splits(scored, *HELD_OUT), ["split"]), ["split"]
    )
    report = write_parquet(
        ranking_metrics.select("split", "k", "mean_ndcg"),
        join_path(folder, "ranking_quality"),
    )
    log.info("held-out NDCG: %s", sorted(report.collect()))

    ranked = with_row_number(
        scored,
        [F.desc("prediction"), "isbn"],
        "rank",
        start=1,
        within=["split", "user_id"],
    )
    return ranked.withColumn("rank", F.col("rank").cast("int")).withColumnRenamed(
        "prediction", "score"
    )


def booster_with_metadata(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a booster with added age, location, author, year and publisher features; score held-out pairs."""
    tables = Tables(spark, tables_dir)
    path = join_path(resolve_output_folder(spark, output_dir), "metadata_reranker")
    enriched = with_metadata(tables.factors(), tables.users(), tables.catalog())
    ratings, *factor_tables = materialize_all(
        tables.split_ratings(), enriched.users, enriched.items
    )
    MetadataBooster().fit(filter_splits(ratings, TRAIN), Factors(*factor_tables)).save(
        path
    )
    model = MetadataBooster.load(spark, path)
    return model.predict(
        filter_splits(ratings, *HELD_OUT), Factors(*factor_tables)
    ).select(_PREDICTION_COLUMNS)
