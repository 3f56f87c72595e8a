"""Tests for factor model training, input validation and persistence."""

from dataclasses import replace
from statistics import mean

import numpy as np
import pytest
from shelfrank.operators.metrics import build_evaluation_report
from shelfrank.queries import training
from shelfrank.queries.indexing import ID_INDEX_SQL
from shelfrank.queries.tables import SPLIT_RATINGS_SQL
from shelfrank.sources.schemas import RATINGS
from tests.support import assert_rows_equal, rmse, collect_rows, run_sql


def load_scorable_ratings(tables_dir):
    """Load the processed ratings whose user and book both occur in the training split."""
    ratings = collect_rows(run_sql(SPLIT_RATINGS_SQL, tables_dir))
    train_users, train_books, *_ = map(
        set, zip(*(row for row in ratings if row[3] == "train"))
    )
    return [row for row in ratings if row[0] in train_users and row[1] in train_books]


@pytest.fixture(scope="module")
def scorable(learnable_tables):
    return load_scorable_ratings(learnable_tables)


def values(ratings, *splits):
    return [rating for _, _, rating, split in ratings if split in splits]


def compute_mean_baseline_rmse(ratings, *splits):
    training_mean = mean(values(ratings, "train"))
    return rmse(rating - training_mean for rating in values(ratings, *splits))


def compute_factor_rmse(user_factors, item_factors, ratings, *splits):
    return rmse(
        user_factors[user] @ item_factors[isbn] - rating
        for user, isbn, rating, split in ratings
        if split in splits
    )


@pytest.fixture(scope="module")
def skewed_ratings(frame):
    """Build skewed ratings in which one user rates every book and one book is rated by every user."""
    rng = np.random.default_rng(1)
    true_ratings = np.ndenumerate(
        rng.uniform(0.5, 2, (40, 2)) @ rng.uniform(0.5, 2, (2, 200))
    )
    return frame(
        [
            (str(u), f"é{b}", int(rating))
            for (u, b), rating in true_ratings
            if u * b == 0 or rng.random() < 0.1
        ],
        RATINGS,
    )


def test_empty_input_returns_no_recommendations_and_selects_smallest_model(
    spark, empty_tables
):
    assert_rows_equal(training.als_fit_implicit(spark, empty_tables), [])
    assert_rows_equal(
        training.tune_als(spark, empty_tables).filter("chosen"),
        [(20, 10, 0, None, True, None)],
    )
