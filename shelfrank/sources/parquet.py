"""Parquet sources and sinks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.sources.storage import (
    FILE_STREAM_OPTIONS,
    is_file,
    require_complete,
    require_exists,
)

ROWS_PER_FILE = 100_000


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet folder or single file as a stream with an explicit schema."""
    require_exists(spark, path)
    reader = spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS)
    if is_file(spark, path):
        # Spark's file stream source rejects a single file path, but accepts a glob matching only that file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(path)


def _read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet and restore the schema's column order, since Spark moves partition columns to the end."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read an upstream job's output, raising if the folder is missing or only partially written."""
    require_complete(spark, path)
    if schema is None:
        return spark.read.parquet(path)
    return _read_with_schema(spark, path, StructType.fromDDL(schema))


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, partitioned by ``partition_by``, and return the stored table.

    Overwrite is static: it replaces the whole table, including partitions absent from ``df``. Each task
    writes its own rows for each partition, so a skewed value is never shuffled into a single task.
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return _read_with_schema(df.sparkSession, path, df.schema)


def compute_file_count(row_count: int, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Return how many files can be filled with at least ``rows_per_file`` rows each, with a minimum of one."""
    return max(1, row_count // rows_per_file)


def repartition_by_rows(
    df: DataFrame, num_partitions: int | None = None, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Repartition round-robin into ``num_partitions``, which is derived from the row count by default."""
    return df.repartition(
        num_partitions or compute_file_count(df.count(), rows_per_file)
    )
