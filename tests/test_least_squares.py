"""Tests for fold-in, factor refresh and the distributed solver against dense linear algebra references."""

import re
from collections import defaultdict

import numpy as np
import pytest
from shelfrank.queries import serving, training
from shelfrank.queries.tables import CLEAN_RATINGS_SQL, PROCESSED_RATINGS_SQL, Tables
from shelfrank.sources.schemas import RATINGS
from tests.support import (
    assert_rows_equal,
    rank_by_dot_product,
    collect_rows,
    run_sql,
    collect_vectors,
)

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["sample_tables", "awkward_tables", "empty_tables"]
)


def load_ratings_and_book_vectors(ratings_sql, tables_dir):
    ratings = run_sql(
        f"SELECT * FROM ({ratings_sql}) SEMI JOIN item_factors USING (isbn)", tables_dir
    )
    return collect_rows(ratings), collect_vectors(
        run_sql("FROM item_factors", tables_dir), "isbn"
    )


def group_ratings(ratings):
    groups = defaultdict(dict)
    for entity_id, other_id, rating in ratings:
        groups[entity_id][other_id] = rating
    return groups


def solve_explicit_factors(ratings, fixed_factors):
    """Solve factors for each ID in the first column by ridge regression on the second column's fixed factors."""
    factors = {}
    for entity_id, entity_ratings in group_ratings(ratings).items():
        design = np.vstack(
            [
                *(fixed_factors[other_id] for other_id in entity_ratings),
                np.sqrt(0.1 * len(entity_ratings)) * np.eye(20),
            ]
        )
        factors[entity_id] = np.linalg.lstsq(
            design, [*entity_ratings.values(), *[0] * 20]
        )[0]
    return factors


def solve_implicit_factors(ratings, fixed_factors):
    """Solve implicit-feedback factors by weighted ridge regression over all books, including unrated ones."""
    factors = {}
    item_matrix = np.array(list(fixed_factors.values()))
    for entity_id, entity_ratings in group_ratings(ratings).items():
        values = np.array([entity_ratings.get(isbn, 0) for isbn in fixed_factors])
        weighted = item_matrix.T * (1 + values)
        regularization = 0.1 * max(1, np.count_nonzero(values))
        factors[entity_id] = np.linalg.solve(
            weighted @ item_matrix + regularization * np.eye(20),
            weighted @ (values > 0),
        )
    return factors


def vectors_to_rows(vectors):
    return [(entity_id, vector.tolist()) for entity_id, vector in vectors.items()]


@parametrize_datasets
def test_fold_in_solves_factors_for_new_users_only(spark, request, tmp_path, folder):
    tables_dir = request.getfixturevalue(folder)
    new_user_ratings_sql = (
        f"SELECT * FROM ({CLEAN_RATINGS_SQL}) ANTI JOIN user_factors USING (user_id)"
    )
    ratings, item_factors = load_ratings_and_book_vectors(
        new_user_ratings_sql, tables_dir
    )
    user_factors = solve_explicit_factors(ratings, item_factors)
    ratings_by_user = group_ratings(ratings)
    assert_rows_equal(
        training.fold_in_users(spark, tables_dir, str(tmp_path)),
        [
            (user, n, len(ratings_by_user[user]), float(x))
            for user in user_factors
            for n, x in enumerate(user_factors[user], start=1)
        ],
    )
    saved_factors = spark.read.parquet(str(tmp_path / "new_user_factors"))
    assert saved_factors.dtypes == Tables(spark, tables_dir).read("user_factors").dtypes
    assert_rows_equal(saved_factors, vectors_to_rows(user_factors), tolerance=1e-6)


def test_fold_in_personalizes_recommendations_for_new_users_who_rated_a_known_book(
    spark, sample_tables
):
    ratings, item_factors = load_ratings_and_book_vectors(
        CLEAN_RATINGS_SQL, sample_tables
    )
    stored_user_factors = collect_vectors(
        run_sql("FROM user_factors", sample_tables), "user_id"
    )
    new_user_factors = solve_explicit_factors(
        [row for row in ratings if row[0] not in stored_user_factors], item_factors
    )
    requests_sql = "SELECT request_id, user_id, greatest(coalesce(top_n, 10), 0) FROM recommend_requests WHERE user_id <> ''"
    personalized = [
        (request_id, rank, user, "als", *item_score)
        for request_id, user, top_n in collect_rows(
            run_sql(requests_sql, sample_tables)
        )
        if user in new_user_factors
        for rank, item_score in enumerate(
            rank_by_dot_product(new_user_factors[user], item_factors)[:top_n], start=1
        )
    ]
    unchanged = [
        row
        for row in collect_rows(run_sql(serving.SERVED_LISTS_SQL, sample_tables))
        if row[2] not in new_user_factors
    ]
    assert personalized and {row[3] for row in unchanged} == {"als", "popular"}
    assert_rows_equal(
        serving.recommend_with_fold_in(spark, sample_tables), personalized + unchanged
    )
