"""Tests for item-item similarity based on co-likes and for grouping editions of the same work."""

from collections import defaultdict
from math import sqrt
from random import Random

import pytest

from shelfrank.operators import co_liking
from shelfrank.operators.co_liking import get_co_liked_books
from shelfrank.operators.editions import group_editions, with_pooled_ratings
from tests.support import assert_rows_equal

RATINGS_SCHEMA = "user_id string, isbn string, rating int"


def compute_reference_neighbours(ratings: list[tuple], n: int) -> list[tuple]:
    liked_by, rows = defaultdict(set), []
    for user, isbn, rating in ratings:
        liked_by[isbn] |= {user} if rating >= 4 else set()
    for isbn, users in liked_by.items():
        co_likes = {
            other: len(users & other_users)
            for other, other_users in liked_by.items()
            if other != isbn
        }
        candidates = [
            (other, k, k / sqrt(len(users) * len(liked_by[other])))
            for other, k in co_likes.items()
            if k >= 2
        ]
        candidates.sort(key=lambda entry: (-round(entry[2], 9), entry[0]))
        rows += [(isbn, rank, *entry) for rank, entry in enumerate(candidates[:n], 1)]
    return rows


@pytest.mark.parametrize("division", [{}, {"tile_pairs": 150, "shelf_books": 4}])
def test_neighbours_match_brute_force_regardless_of_tiling(frame, division):
    rng = Random(7)
    books = [f"b{i}" for i in range(30)]
    ratings = [
        (f"u{user}", isbn, rng.randrange(11))
        for user in range(40)
        for isbn in rng.sample(books, 5)
    ]
    ratings += [
        (user, isbn, 9)
        for user in ("library", "school")
        for isbn in rng.sample(books, 25)
    ]
    ratings += [(f"u{user}", "bestseller", 8) for user in range(40)]
    assert_rows_equal(
        get_co_liked_books(frame(ratings, RATINGS_SCHEMA), n=3, **division),
        compute_reference_neighbours(ratings, 3),
    )


def test_books_are_encoded_as_int32_and_ties_break_by_isbn_regardless_of_popularity(
    frame, monkeypatch
):
    captured, in_tiles = [], co_liking._in_tiles
    monkeypatch.setattr(
        co_liking,
        "_in_tiles",
        lambda *args: captured.append(in_tiles(*args)) or captured[0],
    )
    # Books that share 2 of 4, 3 of 9 or 4 of 16 likes with "x" have the same cosine similarity to it.
    liked_by = {
        "x": range(4),
        "a": range(16),
        "b": range(2, 6),
        "c": range(1, 10),
        "d": range(2, 6),
        "e": range(2, 6),
    }
    ratings = [
        (f"u{user}", isbn, 9) for isbn, users in liked_by.items() for user in users
    ]
    assert_rows_equal(
        get_co_liked_books(frame(ratings, RATINGS_SCHEMA), n=2),
        compute_reference_neighbours(ratings, 2),
    )
    assert dict(captured[0].dtypes)["shelf"] == "array<int>"


def test_most_active_user_is_counted_without_generating_all_book_pairs(spark, frame):
    heavy_user_df = spark.range(200_000).selectExpr(
        "'library' AS user_id", "string(id) AS isbn", "9 AS rating"
    )
    ratings = heavy_user_df.union(
        frame([("u", "1", 4), ("u", "2", 10), ("u", "3", 3)], RATINGS_SCHEMA)
    )
    assert_rows_equal(
        get_co_liked_books(ratings), [("1", 1, "2", 2, 1.0), ("2", 1, "1", 2, 1.0)]
    )


def test_editions_ignore_case_and_whitespace_and_count_each_user_once(frame):
    books = [
        ("2", "The  Road", "ΟΔΟΣ"),
        ("1", "\tthe road", "οδος"),
        ("3", "The Róad", "οδος"),
        ("4", "Poems", None),
        ("5", "Poems", None),
    ]
    editions = group_editions(
        frame(books, "isbn string, book_title string, book_author string")
    )
    ratings = frame(
        [
            ("a", "1", 2),
            ("a", "2", 8),
            ("b", "2", 0),
            ("a", "4", 5),
            ("a", "unknown", 1),
        ],
        RATINGS_SCHEMA,
    )
    works = [("1", "1", 2, 2, 4.0), ("2", "1", 2, 2, 4.0), ("3", "3", 1, 0, 0.0)]
    assert_rows_equal(
        with_pooled_ratings(editions, ratings),
        [*works, ("4", "4", 1, 1, 5.0), ("5", "5", 1, 0, 0.0)],
    )
