"""Item-item collaborative filtering: exact cosine nearest neighbours from ratings alone.

Co-occurrence counts are the product of the sparse likes matrix with itself, computed row by row (Gustavson, 1978) in
tiles of bounded work. Pairs are generated only within a tile, which emits each book's top candidates. A tile is either
a block of regular books with all their candidates, or one hot book with a slice of its candidates.

Neighbours share at least two users, so every pair can be found without the most active user. No pairs are generated
for that user; a flag bit on each of their books corrects the counts.

A user's books are shuffled to every tile that contains one of them, so each is encoded as a single integer: twice its
index when sorted by like count and ISBN, plus its flag bit.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import join_lookup
from shelfrank.operators.numbering import with_row_number
from shelfrank.operators.ranking import top_k
from shelfrank.operators.sizing import compute_task_count
from shelfrank.sources.scratch import materialize

MIN_LIKED_RATING = 4
TILE_PAIRS = 1 << 21
SHELF_BOOKS = 1 << 10

_MIN_SHARED_USERS = 2
# Batches per block. A user's books are shuffled to a block once and reused by all of its batches.
_RUNS_PER_BLOCK = 16
# Approximate size overhead, measured in book IDs, of shuffling one chunk of a user's books to a block.
_BOOKS_PER_VISIT = 16
_TILE_KEYS = ["task", "block", "slice"]
_NEIGHBOUR_SCHEMA = (
    "book long, other long, shared_users long, similarity double, billionths double"
)


class _PopularityLevels(NamedTuple):
    """Distinct like counts (``admirers``) and the first book ID for each. With n likes there are at most sqrt(2n)."""

    first_books: np.ndarray
    admirers: np.ndarray

    def of(self, books: np.ndarray) -> np.ndarray:
        return self.admirers[np.searchsorted(self.first_books, books, side="right") - 1]


def _run_start_indices(*keys: np.ndarray) -> np.ndarray:
    """Return, for each position, the start index of its run of equal ``keys``."""
    is_run_start = np.any([np.diff(key, prepend=-1) != 0 for key in keys], axis=0)
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def _prune_pairs(
    book_ids: np.ndarray,
    other_ids: np.ndarray,
    counts: np.ndarray,
    popularity: _PopularityLevels,
    n: int,
) -> pa.Table:
    """Keep the pairs that could rank in their book's top ``n``. Input pairs must be sorted in ascending order."""
    shared_users = counts + (book_ids & other_ids & 1)
    valid_indices = np.flatnonzero(
        (book_ids != other_ids) & (shared_users >= _MIN_SHARED_USERS)
    )
    book_ids = book_ids[valid_indices]
    other_ids = other_ids[valid_indices]
    shared_users = shared_users[valid_indices]
    other_like_counts = popularity.of(other_ids)
    similarity = shared_users / np.sqrt(
        popularity.of(book_ids).astype(float) * other_like_counts
    )
    scaled_similarity = np.floor(similarity * 1e9 + 0.5)
    order = np.lexsort((-scaled_similarity, book_ids))
    # Encoded IDs follow ISBN order only among books with equal like counts, so other ties are broken later.
    num_more_similar = _run_start_indices(
        book_ids, scaled_similarity[order]
    ) - _run_start_indices(book_ids)
    num_tied_before = np.arange(len(order)) - _run_start_indices(
        book_ids, scaled_similarity[order], other_like_counts[order]
    )
    top_indices = order[num_more_similar + num_tied_before < n]
    columns = (
        book_ids[top_indices],
        other_ids[top_indices],
        shared_users[top_indices],
        similarity[top_indices],
        scaled_similarity[top_indices],
    )
    return pa.table(
        list(columns), ["book", "other", "shared_users", "similarity", "billionths"]
    )


def _top_pairs_in_tile(
    tile: pa.Table, popularity: _PopularityLevels, n: int, pairs_per_batch: int
) -> pa.Table:
    """Count co-occurrences of each row's ``own`` and ``shelf`` books, batched by book, and keep the top pairs."""
    source_ids, candidate_ids = (
        pc.list_flatten(tile[name]).to_numpy() for name in ("own", "shelf")
    )
    source_sizes, chunk_sizes = (
        pc.list_value_length(tile[name]).to_numpy() for name in ("own", "shelf")
    )
    order = np.argsort(source_ids)
    stride = int(candidate_ids.max()) + 1
    row_indices = np.repeat(np.arange(len(tile)), source_sizes)[order]
    source_ids, candidate_counts, chunk_ends = (
        source_ids[order].astype(np.int64),
        chunk_sizes[row_indices],
        np.cumsum(chunk_sizes)[row_indices],
    )
    split_indices = (
        np.flatnonzero(
            np.diff(
                (np.cumsum(candidate_counts) - candidate_counts)[
                    _run_start_indices(source_ids)
                ]
                // pairs_per_batch
            )
        )
        + 1
    )

    results = []
    for batch_source_ids, sizes, ends in zip(
        *(
            np.split(column, split_indices)
            for column in (source_ids, candidate_counts, chunk_ends)
        )
    ):
        book_ids, inverse_indices = np.unique(batch_source_ids, return_inverse=True)
        candidate_indices = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )
        encoded_pairs, counts = np.unique(
            np.repeat(inverse_indices * stride, sizes)
            + candidate_ids[candidate_indices],
            return_counts=True,
        )
        book_indices, other_ids = np.divmod(encoded_pairs, stride)
        results.append(
            _prune_pairs(book_ids[book_indices], other_ids, counts, popularity, n)
        )
    return pa.concat_tables(results)


def _in_tiles(likes: DataFrame, blocks: int, shelf_books: int) -> DataFrame:
    """Split each user's books into bounded chunks (``shelf``) and replicate them to every tile with one of the books."""
    is_sliced = F.col("slices") > 1
    num_chunks = F.ceil(F.col("liked") / shelf_books)
    block_id = F.when(is_sliced, -1 - F.col("book")).otherwise(
        F.pmod(F.xxhash64("book"), F.lit(blocks))
    )
    book_list = F.collect_list("book")
    chunks = likes.groupBy(
        "user_id", F.pmod(F.hash("book"), num_chunks).alias("number")
    ).agg(book_list.alias("shelf"))
    user_blocks = likes.groupBy(
        "user_id", num_chunks.alias("shelves"), block_id.alias("block"), "slices"
    ).agg(book_list.alias("own"))
    exploded_blocks = user_blocks.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("shelves") - 1))
    )

    def get_slice_id(book: Column) -> Column:
        return F.pmod(F.xxhash64(book), F.col("slices"))

    slice_ids = F.when(
        is_sliced, F.array_distinct(F.transform("shelf", get_slice_id))
    ).otherwise(F.array(F.lit(0)))
    sliced_chunks = join_lookup(
        exploded_blocks, chunks, ["user_id", "number"]
    ).withColumn("slice", F.explode(slice_ids))
    books_in_slice = F.when(
        is_sliced, F.filter("shelf", lambda book: get_slice_id(book) == F.col("slice"))
    )
    partition_id = (
        F.when(is_sliced, F.pmod(F.hash("block", "slice"), F.lit(blocks)))
        .otherwise(F.col("block"))
        .cast("int")
    )
    return sliced_chunks.withColumns(
        {"task": partition_id, "shelf": books_in_slice.otherwise(F.col("shelf"))}
    ).select(*_TILE_KEYS, "own", "shelf")


def _index_books(books: DataFrame, count: int) -> tuple[DataFrame, _PopularityLevels]:
    """Assign each of the ``count`` books an encoded ID as ``book``, using 32-bit integers when they fit."""
    encoded_id = (2 * F.col("place") + F.col("marked")).cast(
        "int" if count < 1 << 30 else "long"
    )
    indexed_books = materialize(
        with_row_number(books, ["admirers", "isbn"], "place")
        .withColumn("book", encoded_id)
        .drop("place")
    )
    level_starts = (
        indexed_books.groupBy("admirers")
        .agg(F.min("book").alias("book"))
        .toArrow()
        .sort_by("book")
    )
    return indexed_books, _PopularityLevels(
        level_starts["book"].to_numpy(), level_starts["admirers"].to_numpy()
    )


def get_co_liked_books(
    ratings: DataFrame,
    n: int = 10,
    min_rating: int = MIN_LIKED_RATING,
    tile_pairs: int = TILE_PAIRS,
    shelf_books: int = SHELF_BOOKS,
) -> DataFrame:
    """Return each book's ``n`` nearest neighbours by ``rank``, given ratings with one row per user and book.

    Neighbours have at least two ``shared_users``, who rated both books ``min_rating`` or higher. Their ``similarity``
    is that count divided by the geometric mean of the two like counts. It is compared to nine decimal places, with
    ties broken by ascending ``other_isbn``. ``tile_pairs`` and ``shelf_books`` only affect how the work is partitioned.
    """
    likes = materialize(
        ratings.filter(F.col("rating") >= min_rating).select("user_id", "isbn")
    )
    user_like_counts = materialize(
        likes.groupBy("user_id").agg(F.count("*").alias("liked"))
    )
    is_most_active_user = (
        F.col("user_id")
        == user_like_counts.agg(
            F.max_by("user_id", F.struct("liked", "user_id"))
        ).first()[0]
    )
    likes = join_lookup(likes, user_like_counts, "user_id")
    books = materialize(
        likes.groupBy("isbn")
        .agg(
            F.count("*").alias("admirers"),
            F.count_if(is_most_active_user).alias("marked"),
            F.sum(F.when(~is_most_active_user, F.col("liked"))).alias("pairs"),
        )
        .filter(F.col("admirers") >= _MIN_SHARED_USERS)
    )
    num_books, estimated_cost = books.agg(
        F.count("*"), F.sum(F.col("pairs") + _BOOKS_PER_VISIT * F.col("admirers"))
    ).first()
    num_blocks = compute_task_count(
        ratings.sparkSession,
        estimated_cost or 0,
        max(1, tile_pairs // 16),
        _RUNS_PER_BLOCK * tile_pairs,
    )
    books, popularity = _index_books(books, num_books)
    slice_counts = books.select(
        "isbn", "book", F.ceil(F.col("pairs") / tile_pairs).alias("slices")
    )
    tiles = _in_tiles(
        materialize(
            join_lookup(likes.filter(~is_most_active_user), slice_counts, "isbn").drop(
                "isbn"
            )
        ),
        num_blocks,
        shelf_books,
    )
    grouped_tiles = tiles.repartitionById(num_blocks, "task").groupBy(*_TILE_KEYS)
    candidates = grouped_tiles.applyInArrow(
        lambda tile: _top_pairs_in_tile(tile, popularity, n, tile_pairs),
        _NEIGHBOUR_SCHEMA,
    )
    candidates_with_isbn = join_lookup(
        candidates, books.selectExpr("book AS other", "isbn AS other_isbn"), "other"
    )
    ranked = top_k(
        candidates_with_isbn, ["book"], [F.desc("billionths"), "other_isbn"], n
    ).join(books.select("book", "isbn"), "book")
    return ranked.select("isbn", "rank", "other_isbn", "shared_users", "similarity")
