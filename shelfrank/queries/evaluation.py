"""Model evaluation jobs: holdout metrics, baseline comparisons and full-catalog metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import diagnostics, metrics, ranking, recommendation
from shelfrank.operators.events import latest_ratings
from shelfrank.operators.factors import recommend_for_users
from shelfrank.queries.scoring import RANKED_BOOKS_SQL
from shelfrank.queries.serving import SERVED_LISTS_SQL
from shelfrank.queries.tables import (
    CLEAN_USERS_SQL,
    LATEST_RATINGS_SQL,
    SPLIT_RATINGS_SQL,
    Tables,
)
from shelfrank.sources.scratch import materialize

MODEL_GROUP_KEYS = ["model_name", "split"]

_K_VALUES_SQL = "unnest([5, 10, 20]) AS cuts(k)"
_GAIN_SQL = "CASE WHEN rating >= 4 THEN rating ELSE 0 END"

SCORED_HOLDOUTS_SQL = "SELECT * FROM past_holdouts WHERE isfinite(prediction)"

_RANKS_SQL = """
(row_number() OVER (PARTITION BY model_name, split, user_id ORDER BY prediction DESC, isbn))::INT AS rank,
row_number() OVER (PARTITION BY model_name, split, user_id ORDER BY rating DESC) AS ideal_rank
"""

RANKED_HOLDOUTS_SQL = f"SELECT *, {_RANKS_SQL} FROM ({SCORED_HOLDOUTS_SQL})"

_RANKING_METRICS_SQL = f"""
count(*) FILTER (rating >= 4 AND rank <= k) AS hits, hits / k AS precision,
coalesce(hits / nullif(count(*) FILTER (rating >= 4), 0), 0) AS recall,
coalesce(sum({_GAIN_SQL} / log2(rank + 1)) FILTER (rank <= k), 0) AS dcg,
coalesce(sum({_GAIN_SQL} / log2(ideal_rank + 1)) FILTER (ideal_rank <= k), 0) AS ideal_dcg,
coalesce(dcg / nullif(ideal_dcg, 0), 0) AS ndcg
"""

USER_RANKING_METRICS_SQL = f"""
SELECT model_name, split, user_id, k, {_RANKING_METRICS_SQL}
FROM ({RANKED_HOLDOUTS_SQL}), {_K_VALUES_SQL} GROUP BY model_name, split, user_id, k
"""


def _read_holdouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).read("past_holdouts")


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE, R2 and explained variance per model and split."""
    return metrics.compute_regression_metrics(
        _read_holdouts(spark, tables_dir), MODEL_GROUP_KEYS
    )


REGRESSION_METRICS_SQL = f"""
SELECT model_name, split, count(*) AS pairs, avg((rating - prediction) ** 2) AS mse, sqrt(mse) AS rmse,
       avg(abs(rating - prediction)) AS mae, 1 - mse / nullif(avg((rating - mean) ** 2), 0) AS r2,
       avg((prediction - mean) ** 2) AS explained_variance
FROM (SELECT *, avg(rating) OVER (PARTITION BY model_name, split) AS mean FROM ({SCORED_HOLDOUTS_SQL}))
GROUP BY model_name, split
"""


def top_k_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's top 10 held-out books by predicted score, per model and split."""
    top_k = metrics.top_k_per_user(
        _read_holdouts(spark, tables_dir), 10, MODEL_GROUP_KEYS
    )
    return top_k.select(
        *MODEL_GROUP_KEYS, "user_id", "rank", "isbn", "rating", "prediction"
    )


TOP_HOLDOUTS_SQL = f"""
SELECT model_name, split, user_id, rank, isbn, rating, prediction FROM ({RANKED_HOLDOUTS_SQL}) WHERE rank <= 10
"""


def merge_ranked_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's top 5 re-ranker books, backfilled to 10 from ALS without duplicates."""
    holdouts = _read_holdouts(spark, tables_dir)
    user_keys = ["split", "user_id"]
    ranked_lists = [
        metrics.top_k_per_user(
            holdouts.filter(F.col("model_name") == model_name), k, ["split"]
        )
        for model_name, k in (("reranker", 5), ("als", 10))
    ]
    return ranking.merge_ranked_lists(ranked_lists, user_keys, 10).select(
        *user_keys, "rank", "isbn", "model_name", "source_rank"
    )


MERGED_LISTS_SQL = f"""
WITH firsts AS (
    SELECT split, user_id, isbn, model_name, rank AS source_rank FROM ({RANKED_HOLDOUTS_SQL})
    WHERE rank <= CASE model_name WHEN 'reranker' THEN 5 WHEN 'als' THEN 10 END
    QUALIFY row_number() OVER (PARTITION BY split, user_id, isbn ORDER BY model_name = 'als') = 1
)
SELECT split, user_id,
       (row_number() OVER (PARTITION BY split, user_id ORDER BY model_name = 'als', source_rank))::INT AS rank,
       isbn, model_name, source_rank
FROM firsts QUALIFY rank <= 10
"""


def precision_recall_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean precision@k and recall@k per model and split for k = 5, 10 and 20."""
    mean_metrics = metrics.aggregate_ranking_metrics(
        metrics.ranking_quality(_read_holdouts(spark, tables_dir), MODEL_GROUP_KEYS),
        MODEL_GROUP_KEYS,
    )
    return mean_metrics.select(
        *MODEL_GROUP_KEYS, "k", "users", "mean_precision", "mean_recall"
    )


PRECISION_RECALL_SQL = f"""
SELECT model_name, split, k, count(*) AS users, avg(precision) AS mean_precision, avg(recall) AS mean_recall
FROM ({USER_RANKING_METRICS_SQL}) GROUP BY ALL
"""


def ndcg_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute DCG, ideal DCG and NDCG at each k per model, split and user."""
    user_metrics = metrics.ranking_quality(
        _read_holdouts(spark, tables_dir), MODEL_GROUP_KEYS
    )
    return user_metrics.select(
        *MODEL_GROUP_KEYS, "user_id", "k", "dcg", "ideal_dcg", "ndcg"
    )


USER_NDCG_SQL = f"SELECT model_name, split, user_id, k, dcg, ideal_dcg, ndcg FROM ({USER_RANKING_METRICS_SQL})"


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report all 13 regression and ranking metrics per model and split."""
    return metrics.build_evaluation_report(
        _read_holdouts(spark, tables_dir), MODEL_GROUP_KEYS
    ).drop("pairs")


EVALUATION_REPORT_SQL = f"""
SELECT model_name, split, unnest(['rmse', 'mae', 'r2', 'var']) AS metric,
       unnest([rmse, mae, r2, explained_variance]) AS value
FROM ({REGRESSION_METRICS_SQL})
UNION ALL
SELECT model_name, split, unnest(['precision@', 'recall@', 'ndcg@']) || k,
       unnest([avg(precision), avg(recall), avg(ndcg)])
FROM ({USER_RANKING_METRICS_SQL}) GROUP BY model_name, split, k
"""


def relevance_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute ROC AUC for relevant versus non-relevant books per model and split, pooled across users."""
    return metrics.compute_relevance_auc(
        _read_holdouts(spark, tables_dir), MODEL_GROUP_KEYS
    )


RELEVANCE_AUC_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, split ORDER BY prediction)
              + (count(*) OVER (PARTITION BY model_name, split, prediction) - 1) / 2 AS mid_rank
    FROM ({SCORED_HOLDOUTS_SQL})
)
SELECT model_name, split, count(*) FILTER (rating >= 4) AS liked_pairs, count(*) FILTER (rating < 4) AS other_pairs,
       (sum(mid_rank) FILTER (rating >= 4) - liked_pairs * (liked_pairs + 1) / 2)
       / nullif(liked_pairs * other_pairs, 0) AS auc
FROM ranked GROUP BY model_name, split
"""


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the re-ranker with ALS by per-user NDCG, using only pairs scored by both models."""
    return diagnostics.compare_models(
        _read_holdouts(spark, tables_dir), baseline="als", challenger="reranker"
    )


MODEL_COMPARISON_SQL = f"""
WITH shared AS (
    SELECT * FROM ({SCORED_HOLDOUTS_SQL}) WHERE model_name IN ('als', 'reranker')
    QUALIFY count(*) OVER (PARTITION BY split, user_id, isbn) = 2
), quality AS (
    SELECT model_name, split, user_id, count(*) AS pairs, {_RANKING_METRICS_SQL}
    FROM (SELECT *, 10 AS k, {_RANKS_SQL} FROM shared) GROUP BY model_name, split, user_id, k
)
SELECT split, sum(a.pairs)::BIGINT AS pairs, count(*) AS users, avg(a.ndcg) AS als_ndcg,
       avg(r.ndcg) AS reranker_ndcg, count(*) FILTER (r.ndcg - a.ndcg > 1e-9) AS users_better,
       count(*) FILTER (a.ndcg - r.ndcg > 1e-9) AS users_worse
FROM quality a JOIN quality r USING (split, user_id)
WHERE a.model_name = 'als' AND r.model_name = 'reranker' GROUP BY split
"""


def error_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's RMSE and MAE per age band to identify segments where it underperforms."""
    tables = Tables(spark, tables_dir)
    return diagnostics.compute_error_by_age_band(
        tables.read("past_holdouts"), tables.users(), MODEL_GROUP_KEYS
    )


AGE_BAND_ERRORS_SQL = f"""
SELECT model_name, split,
       CASE WHEN age IS NULL THEN 0 WHEN age < 18 THEN 1 WHEN age < 30 THEN 2 WHEN age < 50 THEN 3
            ELSE 4 END AS age_band,
       count(*) AS pairs, count(DISTINCT user_id) AS users, sqrt(avg((prediction - rating) ** 2)) AS rmse,
       avg(abs(prediction - rating)) AS mae
FROM ({SCORED_HOLDOUTS_SQL}) LEFT JOIN ({CLEAN_USERS_SQL}) USING (user_id) GROUP BY ALL
"""


def prediction_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean actual rating per prediction bucket. Check this before displaying scores as ratings."""
    return diagnostics.compute_calibration(
        _read_holdouts(spark, tables_dir), MODEL_GROUP_KEYS
    )


CALIBRATION_SQL = f"""
SELECT model_name, split, floor(least(greatest(prediction, 0), 10) + 0.5)::INT AS predicted, count(*) AS pairs,
       avg(prediction) AS mean_prediction, avg(rating) AS mean_rating
FROM ({SCORED_HOLDOUTS_SQL}) GROUP BY ALL
"""


def mean_baseline_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute errors for the global, user and item training-mean baselines, which a trained model must beat."""
    return diagnostics.compute_mean_baseline_errors(
        materialize(Tables(spark, tables_dir).split_ratings())
    )


MEAN_BASELINE_ERRORS_SQL = f"""
WITH means AS (
    SELECT *, avg(known) OVER () AS overall, avg(known) OVER (PARTITION BY user_id) AS of_user,
           avg(known) OVER (PARTITION BY isbn) AS of_book
    FROM (SELECT *, CASE WHEN split = 'train' THEN rating END AS known FROM ({SPLIT_RATINGS_SQL}))
), errors AS (
    SELECT unnest(['global_mean', 'user_mean', 'item_mean']) AS baseline, split,
           unnest([overall, coalesce(of_user, overall), coalesce(of_book, overall)]) - rating AS miss
    FROM means WHERE split <> 'train' AND overall IS NOT NULL
)
SELECT baseline, split, count(*) AS pairs, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae
FROM errors GROUP BY ALL
"""


def popular_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision@k and recall@k for the popularity fallback on held-out ratings."""
    return diagnostics.compute_popular_baseline_metrics(
        materialize(Tables(spark, tables_dir).split_ratings())
    )


POPULAR_BASELINE_SQL = f"""
WITH rated AS ({SPLIT_RATINGS_SQL}), listed AS (
    SELECT isbn, row_number() OVER (ORDER BY sum(rating)::DOUBLE / count(*) DESC, count(*) DESC, isbn) AS rank
    FROM rated WHERE split = 'train' GROUP BY isbn HAVING count(*) >= 10
), quality AS (
    SELECT split, user_id, k, count(*) FILTER (rating >= 4 AND rank <= k) AS hits,
           coalesce(hits / nullif(count(*) FILTER (rating >= 4), 0), 0) AS recall
    FROM rated LEFT JOIN listed USING (isbn), {_K_VALUES_SQL} GROUP BY split, user_id, k
)
SELECT split, k, count(user_id) AS users, coalesce(sum(hits), 0)::BIGINT AS hits,
       coalesce(avg(hits / k), 0) AS mean_precision, coalesce(avg(recall), 0) AS mean_recall
FROM (SELECT * FROM unnest(['validation', 'test']) AS splits(split), {_K_VALUES_SQL})
LEFT JOIN quality USING (split, k) GROUP BY split, k
"""


def full_catalog_ranking_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the stored model's full-catalog rankings against users' subsequent ratings."""
    tables = Tables(spark, tables_dir)
    later_ratings = latest_ratings(tables.read("rating_events"))
    return diagnostics.compute_full_catalog_ranking_metrics(
        tables.factors(), later_ratings
    )


FULL_CATALOG_METRICS_SQL = f"""
WITH later AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal_rank
    FROM ({LATEST_RATINGS_SQL}) SEMI JOIN user_factors USING (user_id)
), quality AS (
    SELECT user_id, k, {_RANKING_METRICS_SQL}
    FROM later LEFT JOIN ({RANKED_BOOKS_SQL}) USING (user_id, isbn), {_K_VALUES_SQL} GROUP BY user_id, k
)
SELECT k, count(user_id) AS users, coalesce(sum(hits), 0)::BIGINT AS hits,
       coalesce(avg(precision), 0) AS mean_precision, coalesce(avg(recall), 0) AS mean_recall,
       coalesce(avg(ndcg), 0) AS mean_ndcg
FROM {_K_VALUES_SQL} LEFT JOIN quality USING (k) GROUP BY k
"""


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the fraction of the catalog covered by the stored model's top-k recommendations."""
    tables = Tables(spark, tables_dir)
    recs = recommend_for_users(tables.factors(), max(metrics.K_VALUES))
    return metrics.compute_catalog_coverage(recs, tables.catalog().count())


CATALOG_COVERAGE_SQL = f"""
SELECT *, recommended_books / nullif(catalog_books, 0) AS coverage
FROM (SELECT k, count(DISTINCT isbn) AS recommended_books
      FROM {_K_VALUES_SQL} LEFT JOIN ({RANKED_BOOKS_SQL}) ON rank <= k GROUP BY k),
     (SELECT count(DISTINCT isbn) AS catalog_books FROM books WHERE book_title IS NOT NULL)
"""


def recommendation_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the ratio of distinct books to served recommendations for ALS, the popularity fallback and overall."""
    tables = Tables(spark, tables_dir)
    recs = recommendation.recommend(
        tables.read("recommend_requests"), tables.factors(), tables.book_statistics()
    )
    return metrics.compute_recommendation_diversity(recs)


LIST_DIVERSITY_SQL = f"""
SELECT origin AS source, count(isbn) AS recommendations, count(DISTINCT isbn) AS distinct_books,
       coalesce(distinct_books / nullif(recommendations, 0), 0) AS diversity
FROM unnest(['als', 'popular', 'all']) AS origins(origin)
LEFT JOIN ({SERVED_LISTS_SQL}) served ON origin IN (served.source, 'all') GROUP BY origin
"""
