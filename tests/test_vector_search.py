"""Tests comparing exact and approximate top-k vector search with brute-force scoring."""

import numpy as np
import pytest
from shelfrank.operators.factors import score_pairs
from shelfrank.queries import scoring
from shelfrank.queries.tables import Tables
from tests.support import (
    assert_rows_equal,
    rank_by_dot_product,
    collect_rows,
    collect_vectors,
)

QUERIES_SCHEMA = "query_id string, vector array<double>, wanted int"
ITEMS_SCHEMA = "item_id string, vector array<double>"


def generate_edge_case_vectors(count: int, dim: int, seed: int) -> np.ndarray:
    """Generate vectors with widely varying norms, including zero vectors, many duplicates and some near-duplicates."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, dim)) * rng.lognormal(sigma=0.5, size=(count, 1))
    vectors[::3] = 2.0
    vectors[::12] += rng.normal(size=vectors[::12].shape) * 1e-11
    vectors[1::17] = 0
    return vectors


@pytest.mark.parametrize("folder", ["sample_tables", "awkward_tables", "empty_tables"])
def test_approximate_recommendations_have_full_length_exact_scores_and_high_recall(
    spark, request, folder
):
    tables_dir = request.getfixturevalue(folder)
    factors = Tables(spark, tables_dir).factors()
    users = collect_vectors(factors.users, "user_id")
    books = collect_vectors(factors.items, "isbn")
    rows = sorted(
        collect_rows(scoring.approx_recommend_for_all_users(spark, tables_dir))
    )

    assert len(rows) == 10 * len(users)
    top_k_hits = 0
    for user, vector in users.items():
        exact, actual = rank_by_dot_product(vector, books), [
            row[1:] for row in rows if row[0] == user
        ]
        recommended_isbns = {isbn for _, isbn, _ in actual}
        expected = [match for match in exact if match[0] in recommended_isbns]
        assert actual == [
            (rank, *match) for rank, match in enumerate(expected, start=1)
        ]
        top_k_hits += sum(score >= exact[9][1] for _, score in expected)
    assert top_k_hits >= 0.9 * len(rows)


def test_cold_start_pairs_are_dropped_or_scored_as_nan(spark, frame, awkward_tables):
    factors = Tables(spark, awkward_tables).factors()
    pairs = frame(
        [("10", "7"), ("10", "no vector"), (None, "7")], "user_id string, isbn string"
    )
    assert_rows_equal(score_pairs(pairs, factors), [("10", "7", 0.0)])
    scored_df = score_pairs(pairs, factors, cold_start="nan")
    assert_rows_equal(
        scored_df, [("10", "7", 0.0), ("10", "no vector", np.nan), (None, "7", np.nan)]
    )
    with pytest.raises(ValueError, match="cold_start"):
        score_pairs(pairs, factors, cold_start="zero")
