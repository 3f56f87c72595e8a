"""Streaming jobs that count each rating event exactly once.

Events may be redelivered weeks later and still count towards their event date, so there is no watermark:
the partitioned, disk-backed state store retains every event ID.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.validity import ACCEPTED, event_status, is_valid_rating_upsert
from shelfrank.operators.factors import Factors, score_pairs
from shelfrank.sources.schemas import RATING_EVENTS
from shelfrank.sources.scratch import materialize
from shelfrank.sources.stored_tables import BatchTable, KeyedTable
from shelfrank.streaming.job import StreamJob


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["event_id"], return_index=True)[1])


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by event ID, first within each Arrow batch so a heavily redelivered event cannot overload a task."""
    return events.mapInArrow(_deduplicate_within_batches, events.schema).dropDuplicates(
        ["event_id"]
    )


def _extract_new_ratings(events: DataFrame) -> DataFrame:
    """Return the valid rating upserts, deduplicated by event ID, with their UTC ``event_date``."""
    upserts = events.filter(is_valid_rating_upsert()).withColumn(
        "event_date", F.to_date("event_time")
    )
    return _deduplicate_events(
        upserts.select("event_id", "event_date", "user_id", "isbn", "rating")
    )


class EventValidationJob(StreamJob):
    """Deduplicates events, appends the valid ones to a table and quarantines the rest with their rejection reason."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{RATING_EVENTS}, status string"
        self.accepted = BatchTable(spark, self.path("accepted"), schema)
        self.quarantine = BatchTable(spark, self.path("quarantine"), schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_events(stream).withColumn("status", event_status())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("status") == ACCEPTED
        batch_df.persist()
        try:
            self.accepted.write(batch_df.filter(is_accepted), batch_id)
            self.quarantine.write(batch_df.filter(~is_accepted), batch_id)
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        return (
            self.accepted.read()
            .unionByName(self.quarantine.read())
            .drop("event_time", "received_at")
        )


class DailyBookActivityJob(StreamJob):
    """Maintains the daily count and mean of new ratings per book, updating past days as late events arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "event_date date, isbn string, rating_count bigint, avg_rating double"
        # Daily counts increase monotonically, so the row with the highest count is the latest.
        self.table = KeyedTable(
            spark, self.path("days"), schema, ["event_date", "isbn"], ["rating_count"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        by_date_and_book = _extract_new_ratings(stream).groupBy("event_date", "isbn")
        return by_date_and_book.agg(
            F.count("*").alias("rating_count"), F.avg("rating").alias("avg_rating")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class ModelErrorJob(StreamJob):
    """Tracks how many new ratings the model can score each day, and its RMSE and MAE on those ratings."""

    def __init__(self, spark: SparkSession, folder: str, factors: Factors) -> None:
        super().__init__(spark, folder)
        self.factors = factors
        schema = "event_date date, batch bigint, ratings bigint, scored bigint, squared double, absolute double"
        self.sums = KeyedTable(
            spark, self.path("error_sums"), schema, ["event_date", "batch"], ["ratings"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return _extract_new_ratings(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams run without adaptive query execution, which the joins need to handle skewed user keys.
        ratings = materialize(batch_df, self.spark)
        error = F.nanvl("prediction", F.lit(None)) - F.col("rating")
        error_sums = (
            score_pairs(ratings, self.factors, cold_start="nan")
            .groupBy("event_date")
            .agg(
                F.lit(batch_id).alias("batch"),
                F.count("*").alias("ratings"),
                F.count(error).alias("scored"),
                F.sum(error * error).alias("squared"),
                F.sum(F.abs(error)).alias("absolute"),
            )
        )
        self.sums.merge(error_sums)

    def read(self) -> DataFrame:
        scored_count = F.sum("scored")
        return (
            self.sums.read()
            .groupBy("event_date")
            .agg(
                F.sum("ratings").alias("rating_count"),
                scored_count.alias("scored_count"),
                F.sqrt(F.try_divide(F.sum("squared"), scored_count)).alias("rmse"),
                F.try_divide(F.sum("absolute"), scored_count).alias("mae"),
            )
        )
