"""Regression, ranking and diversity metrics.

Prediction DataFrames have the columns ``user_id``, ``isbn``, ``rating`` and ``prediction``, unless ``columns``
overrides the names. Rows without a finite prediction are ignored. ``group_cols`` lists the columns to group the
metrics by, such as model and split.
"""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.config import ColumnNames
from shelfrank.functions.validity import is_finite
from shelfrank.operators.joins import add_missing_labels
from shelfrank.operators.numbering import with_running_offset
from shelfrank.operators.ranking import top_k

# The top-k cutoffs to evaluate, and the minimum rating for a book to count as relevant.
K_VALUES = (5, 10, 20)
RELEVANCE_THRESHOLD = 4


def _safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def filter_finite_predictions(
    predictions: DataFrame, prediction_col: str = "prediction"
) -> DataFrame:
    """Return the rows that have a finite prediction."""
    return predictions.filter(is_finite(F.col(prediction_col)))


def regression_aggregates(
    label_col: str = "rating", prediction_col: str = "prediction"
) -> list[Column]:
    """Return aggregate expressions for ``pairs``, ``mse``, ``rmse``, ``mae``, ``r2`` and ``explained_variance``.

    Definitions follow MLlib's ``RegressionEvaluator``: explained variance is the mean squared deviation of the
    predictions from the mean rating, not a ratio. R2 is null when all ratings are equal.
    """
    error = F.col(prediction_col) - F.col(label_col)
    mse = F.avg(error * error)
    # When merged across partitions, the variance of identical ratings is tiny but not always exactly zero.
    ratings_differ = F.min(label_col) < F.max(label_col)
    return [
        F.count("*").alias("pairs"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(ratings_differ, 1 - F.try_divide(mse, F.var_pop(label_col))).alias("r2"),
        (F.var_pop(prediction_col) + F.avg(error) ** 2).alias("explained_variance"),
    ]


def compute_regression_metrics(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    label_col: str = "rating",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute all ``regression_aggregates`` in a single pass over the predictions."""
    return (
        filter_finite_predictions(predictions, prediction_col)
        .groupBy(*group_cols)
        .agg(*regression_aggregates(label_col, prediction_col))
    )


def top_k_per_user(
    predictions: DataFrame,
    k: int,
    group_cols: Sequence[str] = (),
    columns: ColumnNames = ColumnNames(),
) -> DataFrame:
    """Return each user's ``k`` highest-scoring rows with their ``rank``, breaking ties by ascending ISBN."""
    order_by = [F.desc(columns.prediction), columns.item]
    return top_k(
        filter_finite_predictions(predictions, columns.prediction),
        [*group_cols, columns.user],
        order_by,
        k,
    )


def _standardize_columns(
    predictions: DataFrame, group_cols: Sequence[str], columns: ColumnNames
) -> DataFrame:
    return predictions.select(*group_cols, *astuple(columns)).toDF(
        *group_cols, *astuple(ColumnNames())
    )


def _ideal_gains(relevance_threshold: float, max_k: int) -> Column:
    """Aggregate a user's ``count`` per ``rating`` into the discounted gains of their ideal ranking."""
    repeated = F.array_repeat("rating", F.least("count", F.lit(max_k)).cast("int"))
    sorted_ratings = F.sort_array(
        F.flatten(
            F.collect_list(F.when(F.col("rating") >= relevance_threshold, repeated))
        ),
        asc=False,
    )
    return F.transform(
        F.slice(sorted_ratings, 1, max_k),
        lambda rating, index: rating / F.log2(index + 2),
    )


def compute_list_metrics(
    recommendations: DataFrame,
    ratings: DataFrame,
    group_cols: Sequence[str] = (),
    cuts: Sequence[int] = K_VALUES,
    relevance_threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Compute precision, recall and NDCG for each user in ``ratings`` at each cutoff ``k``.

    ``recommendations`` holds the ``rank`` and ``rating`` of the rated books in each user's list. A relevant
    book's gain is its rating, discounted by ``log2(rank + 1)``. Precision divides by ``k`` even for shorter
    lists. Users with no relevant books are included and score 0.
    """
    user_keys = [*group_cols, "user_id"]
    is_relevant = F.col("rating") >= relevance_threshold

    def sum_at_cutoffs(value: Column) -> Column:
        return F.array(*(F.sum(F.when(F.col("rank") <= k, value)) for k in cuts))

    dcg = sum_at_cutoffs(F.col("rating") / F.log2(F.col("rank") + 1))
    hits = (
        recommendations.filter(is_relevant)
        .groupBy(user_keys)
        .agg(sum_at_cutoffs(F.lit(1)).alias("hits"), dcg.alias("dcg"))
    )
    counts = F.sum("count").alias("pairs"), F.sum(
        F.when(is_relevant, F.col("count")).otherwise(0)
    ).alias("relevant")
    rating_counts = ratings.groupBy(*user_keys, "rating").count()
    totals = rating_counts.groupBy(user_keys).agg(
        *counts, _ideal_gains(relevance_threshold, max(cuts)).alias("gains")
    )

    by_cutoff = totals.join(hits, user_keys, "left").select(
        "*", F.posexplode(F.lit(list(cuts))).alias("cut", "k")
    )
    sums = [
        F.coalesce(F.get(name, "cut"), F.lit(0)).alias(name) for name in ("hits", "dcg")
    ]
    sums.append(
        F.aggregate(
            F.slice("gains", 1, "k"), F.lit(0.0), lambda acc, gain: acc + gain
        ).alias("ideal_dcg")
    )
    return by_cutoff.select(*user_keys, "k", "pairs", "relevant", *sums).withColumns(
        {
            "precision": F.col("hits") / F.col("k"),
            "recall": _safe_divide("hits", "relevant"),
            "ndcg": _safe_divide("dcg", "ideal_dcg"),
        }
    )


def ranking_quality(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    cuts: Sequence[int] = K_VALUES,
    relevance_threshold: float = RELEVANCE_THRESHOLD,
    columns: ColumnNames = ColumnNames(),
) -> DataFrame:
    """Rank each user's rated books by prediction and evaluate the ranking with ``compute_list_metrics``."""
    predictions = _standardize_columns(predictions, group_cols, columns)
    ranked = top_k_per_user(predictions, max(cuts), group_cols)
    user_metrics = compute_list_metrics(
        ranked,
        filter_finite_predictions(predictions),
        group_cols,
        cuts,
        relevance_threshold,
    )
    return user_metrics.withColumnRenamed("user_id", columns.user)


def aggregate_ranking_metrics(
    user_metrics: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the per-user output of ``compute_list_metrics`` into totals and unweighted means per cutoff."""
    return user_metrics.groupBy(*group_cols, "k").agg(
        F.count("*").alias("users"),
        F.sum("pairs").alias("pairs"),
        F.sum("hits").alias("hits"),
        *(
            F.avg(metric).alias(f"mean_{metric}")
            for metric in ("precision", "recall", "ndcg")
        ),
    )


def build_evaluation_report(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    cuts: Sequence[int] = K_VALUES,
    columns: ColumnNames = ColumnNames(),
) -> DataFrame:
    """Return one row per ``metric``: 'rmse', 'mae', 'r2', 'var', and ranking metrics such as 'ndcg@10'."""
    predictions = _standardize_columns(predictions, group_cols, columns)
    regression = compute_regression_metrics(predictions, group_cols).withColumnRenamed(
        "explained_variance", "var"
    )
    regression_rows = regression.unpivot(
        [*group_cols, "pairs"], ["rmse", "mae", "r2", "var"], "metric", "value"
    )
    means = [
        F.col(f"mean_{metric}").alias(metric)
        for metric in ("precision", "recall", "ndcg")
    ]
    ranking = aggregate_ranking_metrics(
        ranking_quality(predictions, group_cols, cuts), group_cols
    )
    ranking_rows = ranking.unpivot(
        [*group_cols, "pairs", "k"], means, "metric", "value"
    )
    metrics_at_k = ranking_rows.withColumn(
        "metric", F.concat_ws("@", "metric", "k")
    ).drop("k")
    return regression_rows.unionByName(metrics_at_k).select(
        *group_cols, "metric", "pairs", "value"
    )


def compute_relevance_auc(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    relevance_threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Compute the exact ROC AUC: the probability that a relevant user-book pair outscores a non-relevant one.

    Ties count as half. The AUC is null unless both classes are present. A cumulative count of the non-relevant
    rows below each distinct score avoids pairwise comparisons.
    """
    is_relevant = F.col("rating") >= relevance_threshold
    by_score = filter_finite_predictions(predictions).groupBy(*group_cols, "prediction")
    counts = by_score.agg(
        F.count_if(is_relevant).alias("liked"), F.count_if(~is_relevant).alias("others")
    )
    u_statistic = F.sum(F.col("liked") * (F.col("others_below") + F.col("others") / 2))
    return (
        with_running_offset(
            counts, ["prediction"], "others", "others_below", within=group_cols
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("liked").alias("liked_pairs"),
            F.sum("others").alias("other_pairs"),
            F.try_divide(
                u_statistic, F.sum("liked").cast("double") * F.sum("others")
            ).alias("auc"),
        )
    )


def compute_catalog_coverage(
    recommendations: DataFrame, catalog_size: int, cuts: Sequence[int] = K_VALUES
) -> DataFrame:
    """Compute the fraction of the catalog that appears in any user's top ``k``; null for an empty catalog."""
    best_ranks = recommendations.groupBy("isbn").agg(F.min("rank").alias("rank"))
    counts = [
        F.struct(
            F.lit(k).alias("k"),
            F.count_if(F.col("rank") <= k).alias("recommended_books"),
        )
        for k in cuts
    ]
    by_cutoff = best_ranks.agg(F.array(*counts).alias("cuts")).select(F.inline("cuts"))
    with_catalog_size = by_cutoff.withColumn(
        "catalog_books", F.lit(catalog_size).cast("bigint")
    )
    return with_catalog_size.withColumn(
        "coverage", F.try_divide("recommended_books", "catalog_books")
    )


def compute_recommendation_diversity(
    recommendations: DataFrame, sources: Sequence[str] = ("als", "popular")
) -> DataFrame:
    """Compute the ratio of distinct books to served recommendations, per ``source`` and overall ('all')."""
    book_counts = recommendations.groupBy("source", "isbn").count()
    labelled = book_counts.withColumn(
        "source", F.explode(F.array("source", F.lit("all")))
    )
    counts = labelled.groupBy("source").agg(
        F.sum("count").alias("recommendations"),
        F.count_distinct("isbn").alias("distinct_books"),
    )
    filled_counts = add_missing_labels(counts, source=[*sources, "all"])
    return filled_counts.withColumn(
        "diversity", _safe_divide("distinct_books", "recommendations")
    )
