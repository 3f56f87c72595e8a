"""Streaming jobs that maintain the ratings and the tables derived from them.

They need no watermark or streaming state: the stored table resolves conflicts between incoming and
existing rows, so late data is never dropped and duplicates have no effect.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.validity import is_valid_rating
from shelfrank.operators.popularity import (
    DEFAULT_TOP_N,
    as_book_statistics,
    get_popular_books,
)
from shelfrank.plans.rating_tables import BookStatistics, RatingTable
from shelfrank.sources.schemas import PAIR_KEYS, RATINGS
from shelfrank.sources.stored_tables import BatchTable, KeyedTable
from shelfrank.streaming.job import StreamJob


class RatingFileIngestJob(StreamJob):
    """Maintains the highest valid rating per user and book across all ingested files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, self.path("ratings"), RATINGS, PAIR_KEYS, ["rating"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_valid_rating())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class LatestRatingsJob(StreamJob):
    """Maintains the latest rating per user and book from a stream of events."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ratings = RatingTable(spark, self.path("ratings"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ratings.apply(batch_df)

    def read(self) -> DataFrame:
        return self.ratings.read()


class PopularBooksJob(StreamJob):
    """Maintains the list of top-rated books as ratings are added, updated and withdrawn."""

    def __init__(
        self, spark: SparkSession, folder: str, length: int = DEFAULT_TOP_N
    ) -> None:
        super().__init__(spark, folder)
        self.length = length
        self.ratings = RatingTable(spark, self.path("ratings"))
        self.statistics = BookStatistics(spark, self.path("statistics"), self.ratings)
        schema = "rank int, isbn string, avg_rating double, rating_count bigint"
        self.lists = BatchTable(spark, self.path("lists"), schema)

    def load_export(self, export: DataFrame) -> None:
        """Bootstrap the ratings from a raw export unless already initialised, then publish the top-rated books."""
        if self.ratings.table.version() == 0:
            self.ratings.load_export(export)
        self._publish()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ratings.apply(batch_df)
        self._publish()

    def _publish(self) -> None:
        self.statistics.refresh()
        book_statistics = as_book_statistics(self.statistics.read())
        self.lists.write(
            get_popular_books(book_statistics, self.length),
            self.statistics.table.version(),
        )

    def read(self) -> DataFrame:
        return self.lists.read(self.lists.numbers()[-1:])
