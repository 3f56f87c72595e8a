"""Query plan tests that simulate a cluster by disabling broadcast joins and scaling thresholds to small data."""

import re

import pytest
from pyspark.sql import functions as F

from shelfrank.operators import (
    cleaning,
    diagnostics,
    factors,
    features,
    metrics,
    popularity,
)
from shelfrank.operators.indexing import IdIndex
from shelfrank.operators.joins import join_lookup
from shelfrank.queries import evaluation, scoring, serving
from shelfrank.queries.cleaning import orphan_rating_ids
from shelfrank.queries.registry import discover_jobs
from shelfrank.queries.tables import Tables
from shelfrank.sources.scratch import materialize
from tests.support import get_executed_plan, settings

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="module")
def ratings(spark):
    """Skewed ratings in which one user accounts for a third of the rows and one book for another third."""
    return materialize(
        spark.range(0, 60_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 'library', string(id div 6 + id % 2 * 10000)) AS user_id",
            "if(id % 3 = 1, 'bestseller', string(id % 19997)) AS isbn",
            "int(id % 11) AS rating",
        )
    )


def make_constant_factors(ratings):
    id_dfs = (ratings.select(key).distinct() for key in ("user_id", "isbn"))
    return factors.Factors(
        *(df.withColumn("features", F.array(F.lit(1.0))) for df in id_dfs)
    )


def make_users(ratings):
    return (
        ratings.select("user_id")
        .distinct()
        .withColumns({"age": F.lit(30), "location": F.lit("a, b")})
    )


def with_dummy_predictions(ratings):
    return ratings.withColumn("prediction", F.hash("isbn") / 1e9)


def join_user_counts(ratings):
    return join_lookup(ratings, ratings.groupBy("user_id").count(), "user_id")


SKEWED_JOINS = {
    "own_aggregate": lambda df: join_user_counts(df)
    .groupBy("user_id")
    .agg(F.max("isbn")),
    "sparse_filter": lambda df: cleaning.filter_min_interactions(
        cleaning.clean_ratings(df), 2, 2
    ),
    "book_statistics": lambda df: features.compute_filtered_statistics(
        cleaning.clean_ratings(df), "isbn", 2
    ),
    "user_statistics": lambda df: features.compute_filtered_statistics(
        cleaning.clean_ratings(df), "user_id", 2
    ),
    "encoding": lambda df: IdIndex(materialize(IdIndex.build(df).entries)).encode(df),
    "scoring": lambda df: factors.score_pairs(df, make_constant_factors(df)),
    "demographics": lambda df: popularity.popular_by_demographic(df, make_users(df)),
    "age_bands": lambda df: diagnostics.compute_error_by_age_band(
        with_dummy_predictions(df), make_users(df)
    ),
}


@pytest.mark.parametrize(
    ("hash_up_to", "join"), [(0, "SortMergeJoin"), ("64m", "ShuffledHashJoin")]
)
@pytest.mark.parametrize("operator", SKEWED_JOINS)
def test_joins_split_skewed_partitions(spark, ratings, operator, hash_up_to, join):
    hash_join_conf = {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": hash_up_to
    }
    with settings(spark, {"spark.sql.shuffle.partitions": 256, **hash_join_conf}):
        joins = re.findall(
            r"\w+Join\S*", get_executed_plan(SKEWED_JOINS[operator](ratings))
        )
    assert set(joins) == {f"{join}(skew=true)"}


def test_ranking_limits_rows_per_user_before_shuffle(ratings):
    plan = get_executed_plan(metrics.ranking_quality(with_dummy_predictions(ratings)))
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == plan.count("Window [")
        == 1
    )


def test_evaluation_report_avoids_extra_scan_for_ideal_ranking(spark, sample_tables):
    assert (
        get_executed_plan(evaluation.evaluation_report(spark, sample_tables)).count(
            "FileScan"
        )
        == 3
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        assert "LessThanOrEqual(rating,10)" in get_executed_plan(
            Tables(spark, sample_tables).clean_ratings()
        )
        assert "isbn" not in get_executed_plan(
            evaluation.regression_metrics(spark, sample_tables)
        )


def test_sparse_filter_scans_and_cleans_ratings_once(spark, sample_tables):
    counts = Tables(spark, sample_tables).processed_ratings().groupBy("isbn").count()
    assert get_executed_plan(counts).count("FileScan") == 1


def test_large_export_is_cleaned_once_with_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cleaning, "MAX_TASK_BYTES", 20_000, raising=False)
    max_partition_sizes = []
    for pairs in (20_000, 80_000):
        path = str(tmp_path / f"export of {pairs}")
        columns = ["string(id div 2) user_id", "hex(hash(id div 2)) isbn"]
        spark.range(0, 2 * pairs, numPartitions=2).selectExpr(
            *columns, "int(id % 2) rating"
        ).write.parquet(path)
        clean_df = cleaning.clean_ratings(spark.read.parquet(path))
        stats = (
            clean_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("pairs"), F.min("rating"))
            .collect()
        )
        assert sum(row.pairs for row in stats) == pairs and {
            row[-1] for row in stats
        } == {1}
        max_partition_sizes.append(max(row.pairs for row in stats))
    assert max_partition_sizes[1] < 1.5 * max_partition_sizes[0]
    assert "Aggregate" not in get_executed_plan(clean_df).split("Exchange")[-1]
    assert (
        get_executed_plan(
            features.compute_filtered_statistics(clean_df, "isbn", 1)
        ).count("FileScan")
        == 1
    )


@pytest.mark.parametrize("broadcast_up_to", [-1, "10m"])
@pytest.mark.parametrize(
    "name",
    [
        "activity_threshold_tradeoff",
        "assemble_pair_features",
        "author_candidates",
        "interaction_summary",
        "item_features",
        "orphan_rating_ids",
        "popular_by_demographic",
        "user_features",
        "user_history",
    ],
)
def test_downstream_steps_do_not_recompute_clean_ratings(
    spark, sample_tables, name, broadcast_up_to
):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_up_to,
        "spark.sql.maxMetadataStringLength": 1_000,
    }
    with settings(spark, overrides):
        assert (
            get_executed_plan(discover_jobs()[name](spark, sample_tables)).count(
                "/ratings.parquet"
            )
            == 1
        )


def test_large_export_spreads_skewed_user_across_partitions_without_skew_join(
    spark, ratings, monkeypatch
):
    expected = sorted(
        cleaning.nullify_sparse_ratings(ratings, "user_id", 3).collect(), key=str
    )
    monkeypatch.setattr(cleaning, "MAX_TASK_BYTES", 400)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        nullified_df = cleaning.nullify_sparse_ratings(ratings, "user_id", 3)
        assert sorted(nullified_df.collect(), key=str) == expected
        user_partitions = nullified_df.select(
            "user_id", F.spark_partition_id()
        ).collect()
    assert (
        len(
            {
                partition_id
                for user, partition_id in user_partitions
                if user == "library"
            }
        )
        > 4
    )


def test_orphan_ids_are_aggregated_before_join(spark, sample_tables):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = get_executed_plan(orphan_rating_ids(spark, sample_tables))
    assert plan.index("Join") < plan.index("Aggregate")


def test_book_statistics_use_one_scan_and_one_join(spark, sample_tables):
    plan = get_executed_plan(Tables(spark, sample_tables).book_statistics())
    assert plan.count("FileScan") == plan.count("Join") == 1


def test_catalog_search_limits_matches_before_shuffle(spark, sample_tables):
    plan = get_executed_plan(serving.search_catalog(spark, sample_tables))
    assert re.search(r"WindowGroupLimit \[pattern.*Partial", plan)


def test_popular_books_pushes_isbn_filter_down_to_catalog_scan(spark, sample_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        assert re.search(
            r"PushedFilters: .*In\(isbn",
            get_executed_plan(serving.popular_books(spark, sample_tables)),
        )
