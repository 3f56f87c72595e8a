"""Schemas of the service's input tables.

User IDs and ISBNs are always strings: an ISBN may start with 0 or end in X. Timestamps are UTC and
stored without a time zone, so dates do not depend on the session's time zone.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

RATINGS = "user_id string, isbn string, rating int"
READERS = "user_id string, location string, age float"
BOOKS = (
    "isbn string, book_title string, book_author string, year_of_publication string, publisher string, "
    "image_url_s string, image_url_m string, image_url_l string"
)
CLEAN_BOOKS = BOOKS.replace("year_of_publication string", "year_of_publication int")
CSV_LINES = "file_name string, line_no bigint, feed string, delivered_at timestamp_ntz, line_text string"
RATING_EVENTS = (
    "event_id bigint, user_id string, isbn string, rating int, withdrawn boolean, "
    "event_time timestamp_ntz, received_at timestamp_ntz"
)
RECOMMEND_REQUESTS = "request_id bigint, requested_at timestamp_ntz, user_id string, top_n int, use_rerank boolean"
NEW_USER_REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, age int, location string, "
    "favorite_authors array<string>, favorite_genres array<string>, top_n int"
)
SEARCH_REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, query_text string, max_results int"
)
USER_FACTORS = "user_id string, features array<float>"
ITEM_FACTORS = "isbn string, features array<float>"
PAST_HOLDOUTS = "user_id string, isbn string, rating int, prediction double, model_name string, split string"

TABLES = {
    "ratings": RATINGS,
    "readers": READERS,
    "books": BOOKS,
    "csv_lines": CSV_LINES,
    "rating_events": RATING_EVENTS,
    "recommend_requests": RECOMMEND_REQUESTS,
    "new_user_requests": NEW_USER_REQUESTS,
    "search_requests": SEARCH_REQUESTS,
    "user_factors": USER_FACTORS,
    "item_factors": ITEM_FACTORS,
    "past_holdouts": PAST_HOLDOUTS,
}

PAIR_KEYS = ["user_id", "isbn"]


class Side(NamedTuple):
    """An entity type (user or item): its ``side`` column value and the names of its ID and index columns."""

    name: str
    key: str
    number: str

    def matches(self) -> Column:
        """Return a predicate selecting this side's rows from a table of both users and items."""
        return F.col("side") == self.name


USER = Side("user", "user_id", "user_index")
ITEM = Side("item", "isbn", "item_index")
SIDES = (USER, ITEM)
