"""Tests for boosted trees trained on stored factors: rating regression, ranking and metadata features."""

from dataclasses import replace
from functools import partial
from itertools import groupby
from statistics import mean

import pytest
from pyspark.sql import functions as F

from shelfrank.concurrency import run_in_parallel
from shelfrank.config import BoosterConfig
from shelfrank.models.metadata_booster import MetadataBooster, with_metadata
from shelfrank.operators.factors import Factors, assemble_pair_features
from shelfrank.operators.metrics import aggregate_ranking_metrics, ranking_quality
from shelfrank.queries import training
from shelfrank.queries.serving import ALS_CANDIDATES_SQL
from shelfrank.queries.tables import CLEAN_BOOKS_SQL, SPLIT_RATINGS_SQL
from shelfrank.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    rmse,
    collect_rows,
    run_sql,
)

RATING_COLUMNS = ["user_id", "isbn", "rating", "split"]
PAIRS_SQL = f"""
SELECT * FROM ({SPLIT_RATINGS_SQL}) SEMI JOIN user_factors USING (user_id) SEMI JOIN item_factors USING (isbn)
"""


@pytest.fixture(scope="module")
def runs(spark, learnable_tables, tmp_path_factory):
    """Return each job's result and output directory. Jobs run concurrently as they mostly wait on small Spark stages."""
    jobs = [
        training.booster_predict,
        training.lambdarank_fit,
        training.booster_with_metadata,
    ]
    output_dirs = {
        job: tmp_path_factory.mktemp(job.__name__)
        for job in [*jobs, training.rerank_candidates]
    }
    results = run_in_parallel(
        spark,
        *(
            partial(job, spark, learnable_tables, str(output_dirs[job]))
            for job in output_dirs
        ),
    )
    return {
        job: (materialize(result), output_dirs[job])
        for job, result in zip(output_dirs, results)
    }


def assert_beats_mean_baseline(predictions, tables_dir, *splits):
    training_mean = mean(
        run_sql(f"{PAIRS_SQL} WHERE split = 'train'", tables_dir)["rating"].to_pylist()
    )
    pairs = [
        (rating, predicted)
        for *_, rating, split, predicted in collect_rows(predictions)
        if split in splits
    ]
    assert rmse(predicted - rating for rating, predicted in pairs) < rmse(
        training_mean - rating for rating, _ in pairs
    )


def test_lambdarank_ndcg_beats_constant_baseline(spark, learnable_tables, runs):
    ranked, output_dir = runs[training.lambdarank_fit]
    assert_matches_sql(ranked.select(RATING_COLUMNS), PAIRS_SQL, learnable_tables)
    rows = sorted(
        ranked.collect(), key=lambda row: (row.split, row.user_id, -row.score, row.isbn)
    )
    for _, user_rows in groupby(rows, key=lambda row: (row.split, row.user_id)):
        assert all(row.rank == rank for rank, row in enumerate(user_rows, start=1))

    def compute_ndcg(score):
        metrics = ranking_quality(
            ranked.select(*RATING_COLUMNS, score.alias("prediction")), ["split"]
        )
        return {
            (row.split, row.k): row.mean_ndcg
            for row in aggregate_ranking_metrics(metrics, ["split"]).collect()
        }

    model_ndcg = compute_ndcg(F.col("score"))
    baseline_ndcg = compute_ndcg(F.lit(0.0))
    assert all(
        model_ndcg[split, 10] > baseline_ndcg[split, 10]
        for split in ("train", "validation", "test")
    )
    saved_metrics = spark.read.parquet(str(output_dir / "ranking_quality"))
    assert_rows_equal(
        saved_metrics,
        [
            (split, k, value)
            for (split, k), value in model_ndcg.items()
            if split != "train"
        ],
    )


def test_metadata_booster_preserves_pairs_and_fits_encodings_on_train_only(
    spark, learnable_tables, runs
):
    predictions, output_dir = runs[training.booster_with_metadata]
    assert_matches_sql(
        predictions.select(RATING_COLUMNS),
        f"{PAIRS_SQL} WHERE split <> 'train'",
        learnable_tables,
    )
    assert_beats_mean_baseline(predictions, learnable_tables, "validation", "test")

    encodings = MetadataBooster.load(
        spark, str(output_dir / "metadata_reranker")
    ).encodings
    assert_matches_sql(
        encodings.filter("category = 'book_author'").select("value", "count"),
        f"""SELECT book_author AS value, count(*) AS count FROM ({PAIRS_SQL}) JOIN ({CLEAN_BOOKS_SQL}) USING (isbn)
            WHERE split = 'train' AND book_author IS NOT NULL GROUP BY book_author""",
        learnable_tables,
    )


@pytest.fixture
def pairs(spark):
    return spark.range(0, 200, numPartitions=4).selectExpr(
        "string(id % 7) AS user_id",
        "string(id) AS isbn",
        "id % 11 AS rating",
        "array(id % 11, sin(id)) AS features",
    )


def test_tuning_selects_smallest_model_on_empty_input(spark, empty_tables):
    assert_rows_equal(
        training.tune_reranker(spark, empty_tables).filter("chosen"),
        [(12, 4, 1, 0, 0, None, None, True, None)],
    )


def test_target_encoding_does_not_leak_training_labels(spark):
    # Each user has a unique location and one rating, so the location's mean rating would leak the label.
    users = spark.range(400).selectExpr(
        "string(id) AS user_id", "string(id) AS location", "float(null) AS age"
    )
    ratings = users.selectExpr(
        "user_id", "'b' AS isbn", "10 * pmod(xxhash64(user_id), 2) AS rating"
    )
    books = spark.sql(
        "SELECT 'b' isbn, string(null) book_author, string(null) publisher, 1999 year_of_publication"
    )
    factors = Factors(
        *(
            df.selectExpr(df.columns[0], "array(1F) AS features")
            for df in (users, books)
        )
    )
    enriched_factors = with_metadata(factors, users, books)
    model = MetadataBooster(BoosterConfig(trees=2)).fit(ratings, enriched_factors)
    predictions = [
        row[-1] for row in collect_rows(model.predict(ratings, enriched_factors))
    ]
    assert len(predictions) == 400 and len(set(predictions)) == 1


@pytest.mark.parametrize(
    "job",
    [training.lambdarank_fit, training.booster_with_metadata, training.recommend],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert_rows_equal(job(spark, empty_tables), [])
