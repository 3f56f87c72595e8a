"""Base class for streaming jobs with a source, a checkpoint and an idempotent sink."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.sources.scratch import scratch_scope
from shelfrank.sources.storage import join_path

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Keep state off-heap in RocksDB for streams started in the block, unless a state store is already configured."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that maintains tables in ``folder``, alongside its checkpoint.

    After a restart, Spark may replay the last micro-batch with the same batch ID. Every ``store``
    implementation must be idempotent so that no data is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return join_path(self.folder, name)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may keep state across micro-batches."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from storage."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute'; without one, process available data and stop."""

        def store_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch_df, batch_id)

        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(store_batch)
        )
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _use_rocksdb_state_store(stream.sparkSession):
            return triggered_writer.option(
                "checkpointLocation", self.path("checkpoint")
            ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.read()
