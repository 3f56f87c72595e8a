"""Incremental ingestion jobs for files delivered after the initial exports, processed as a table of raw lines."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.validity import is_valid_rating
from shelfrank.operators import auditing, cleaning
from shelfrank.operators.numbering import with_row_number
from shelfrank.sources import schemas
from shelfrank.sources.csv_files import BOOKS_FEED, USERS_FEED, Feed, parse_lines
from shelfrank.sources.parquet import write_parquet
from shelfrank.sources.storage import require_exists
from shelfrank.sources.stored_tables import KeyedTable


def read_delivered_lines(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    """Read the files in ``input_dir`` as raw lines, using each file's modification time as its delivery time."""
    require_exists(spark, input_dir)
    lines = spark.read.text(input_dir, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "convert_timezone('UTC', _metadata.file_modification_time) AS delivered_at",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    numbered = with_row_number(
        lines, ["block", "position"], "line_no", start=1, within=["file_name"]
    )
    return numbered.select(
        "file_name",
        "line_no",
        F.lit(feed.name).alias("feed"),
        "delivered_at",
        "line_text",
    )


def audit_deliveries(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine the lines that fail validation, unmodified, and return a data quality report per file."""
    rejected = auditing.validate_lines(lines).filter("rejected")
    write_parquet(
        rejected.select("file_name", "line_no", "feed", "line_text"), quarantine_dir
    )
    return auditing.audit_files(lines)


def write_partitioned_by_rating(
    ratings: DataFrame, path: str, mode: str = "overwrite"
) -> DataFrame:
    """Overwrite or append to a table of valid ratings partitioned by ``rating``, and return the full table."""
    return write_parquet(
        ratings.filter(is_valid_rating()), path, mode, partition_by=["rating"]
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition: source feed, unique key, cleaned schema and validation function."""

    feed: Feed
    key: str
    clean_schema: str
    validate: Callable[[DataFrame], DataFrame]


USERS = Dimension(USERS_FEED, "user_id", schemas.READERS, cleaning.valid_users)
CATALOG = Dimension(BOOKS_FEED, "isbn", schemas.CLEAN_BOOKS, cleaning.valid_books)


class DimensionTable:
    """A stored table of cleaned users or books, where the latest delivered line per key replaces the entire row."""

    def __init__(self, spark: SparkSession, path: str, dimension: Dimension) -> None:
        self.dimension = dimension
        schema = f"{dimension.clean_schema}, delivered_at timestamp_ntz, file_name string, line_no bigint"
        self.table = KeyedTable(
            spark,
            path,
            schema,
            [dimension.key],
            ["delivered_at", "file_name", "line_no"],
        )

    def load_export(self, export: DataFrame) -> None:
        """Clean and store a raw export. Its rows have no delivery time, so any delivered line takes precedence."""
        self.table.merge_once(self.dimension.validate(export))

    def merge_lines(self, lines: DataFrame) -> None:
        """Upsert delivered lines, skipping invalid lines and repeated headers."""
        feed = self.dimension.feed
        parsed = parse_lines(lines, feed).filter(
            F.col(self.dimension.key) != feed.headers[0]
        )
        self.table.merge_once(self.dimension.validate(parsed))

    def read(self) -> DataFrame:
        """Return the current rows with their source ``file_name``, which is null for rows from the export."""
        return self.table.read().drop("delivered_at", "line_no")
