"""Tests for cleaning, indexing, features and splits against hand-computed results and MLlib."""

from collections import Counter

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from shelfrank.config import SplitConfig
from shelfrank.functions.parsing import parse_year
from shelfrank.operators import cleaning, features
from shelfrank.operators.indexing import IdIndex, resolve_users
from shelfrank.operators.splitting import with_split
from shelfrank.queries.tables import CLEAN_RATINGS_SQL, Tables
from shelfrank.sources.schemas import ITEM, RATINGS, READERS, SIDES
from tests.support import assert_rows_equal, collect_rows


def test_clean_ratings_keeps_highest_valid_rating_per_pair(frame):
    boundary_rows = [("u", str(rating), rating) for rating in (-1, 0, 10, 11, None)]
    ratings = frame(
        [
            *boundary_rows,
            *(("v", "a", rating) for rating in (3, 7, 11)),
            (None, "a", 5),
        ],
        RATINGS,
    )
    cleaned = cleaning.clean_ratings(ratings)
    assert_rows_equal(cleaned, [("u", "0", 0), ("u", "10", 10), ("v", "a", 7)])
    assert_rows_equal(cleaning.clean_ratings(cleaned), collect_rows(cleaned))
    assert_rows_equal(
        cleaning.clean_ratings(ratings, min_rating=1), [("u", "10", 10), ("v", "a", 7)]
    )


def test_clean_users_nulls_invalid_ages_and_deduplicates_without_merging_rows(frame):
    expected_ages = {
        4.0: None,
        5.0: 5.0,
        120.0: 120.0,
        121.0: None,
        float("nan"): None,
        None: None,
    }
    users = frame(
        [
            *((str(age), "x", age) for age in expected_ages),
            ("u", "a", 90.0),
            ("u", "b", 200.0),
        ],
        READERS,
    )
    expected = [
        (str(age), "x", cleaned_age) for age, cleaned_age in expected_ages.items()
    ]
    assert_rows_equal(cleaning.clean_users(users), [*expected, ("u", "b", None)])


def test_parse_year_extracts_digits_and_validates_range(frame):
    expected_years = {
        "1800": 1800,
        "2030": 2030,
        "c1999": 1999,
        "-1999": 1999,
        "0" * 30 + "1999": 1999,
    }
    expected_years |= dict.fromkeys(
        [
            "1799",
            "2031",
            "0",
            "unknown",
            "1999.0",
            "1999-2000",
            "99999999999",
            "１９９９",
            "",
        ]
    )
    df = frame([(text,) for text in expected_years], "text string")
    assert_rows_equal(
        df.select("text", parse_year(F.col("text"))), expected_years.items()
    )


def test_min_interactions_filter_is_single_pass(frame):
    ratings = frame([("u1", "a", 1), ("u1", "b", 2), ("u2", "a", 3)], RATINGS)
    assert_rows_equal(cleaning.filter_min_interactions(ratings, 2, 2), [("u1", "a", 1)])


@pytest.mark.parametrize("key", ["user_id", "isbn"])
@pytest.mark.parametrize("minimum", [1, 5, 18])
def test_filtered_statistics_match_filter_then_aggregate(
    spark, awkward_tables, key, minimum
):
    cleaned = Tables(spark, awkward_tables).clean_ratings()
    expected = features.compute_rating_statistics(
        cleaning.filter_min_interactions(cleaned, minimum, minimum), key
    )
    assert_rows_equal(
        features.compute_filtered_statistics(cleaned, key, minimum),
        collect_rows(expected),
    )


def test_undefined_statistics_default_to_zero(frame):
    ratings = frame(
        [("two", "a", 4), ("two", "b", 8), ("one", "a", 7), ("unlisted", "a", 1)],
        RATINGS,
    )
    users = frame(
        [("two", "x", 30.0), ("one", None, None), ("none", "y", 40.0)], READERS
    )
    assert_rows_equal(
        features.user_features(
            features.compute_rating_statistics(ratings, "user_id"), users
        ),
        [
            ("two", "x", 30.0, 2, 6.0, 8**0.5),
            ("one", None, 0.0, 1, 7.0, 0.0),
            ("none", "y", 40.0, 0, 0.0, 0.0),
        ],
    )


def test_id_index_matches_mllib_string_indexer(frame):
    ratings = frame(
        [(user, isbn, 5) for user, isbn in zip(["9", "10", "b", "b", "a"], "xyyzy")],
        RATINGS,
    )
    ratings_with_unseen = ratings.unionByName(
        frame([("zz", None, 1), (None, "new", 2)], RATINGS)
    )
    indexer = StringIndexer(
        inputCols=[side.key for side in SIDES],
        outputCols=[side.number for side in SIDES],
        handleInvalid="keep",
    )
    index = IdIndex.build(ratings)
    encoded = index.encode(ratings_with_unseen)
    assert_rows_equal(
        encoded,
        collect_rows(
            indexer.fit(ratings).transform(ratings_with_unseen).to(encoded.schema)
        ),
    )
    decoded = index.decode(encoded.select("item_index"), ITEM).select("isbn")
    assert_rows_equal(decoded, [(isbn,) for isbn in [*"xyyzy", None, None]])


def test_resolves_users_from_indexed_ratings_without_duplicating_requests(frame):
    ratings = frame([("a", "x", 1), ("b", "x", 1), ("b", "y", 1)], RATINGS)
    requests = frame(
        list(enumerate(["b", "b", "B", "", None])), "request_id bigint, user_id string"
    )
    resolved = resolve_users(requests, IdIndex.build(ratings).encode(ratings))
    assert_rows_equal(
        resolved, [(0, "b", 0, True), (1, "b", 0, True), (2, "B", None, False)]
    )


@pytest.mark.parametrize(
    ("boundary", "split"), [(1_966_208_817, "test"), (1_966_208_818, "train")]
)
def test_split_upper_bound_is_exclusive(frame, boundary, split):
    config = SplitConfig(train=boundary / 2**32, validation=0)
    assert with_split(frame([("1", "2", 5)], RATINGS), config).first().split == split


@pytest.mark.parametrize("stable", [True, False], ids=["by_hash", "at_random"])
def test_splits_are_disjoint_complete_and_match_configured_ratios(spark, stable):
    ratings = spark.range(5_000, numPartitions=4).selectExpr(
        "string(id) AS user_id", "'a' AS isbn", "5 AS rating"
    )
    first_run, same_seed_run, other_seed_run = (
        collect_rows(with_split(ratings, SplitConfig(0.7, 0.2, seed, stable)))
        for seed in (1, 1, 2)
    )
    assert_rows_equal(ratings, [row[:3] for row in first_run])
    expected_sizes = {"train": 3_500, "validation": 1_000, "test": 500}
    assert dict(Counter(row[3] for row in first_run)) == pytest.approx(
        expected_sizes, abs=100
    )
    assert set(first_run) == set(same_seed_run) != set(other_seed_run)
