"""Read WARC archives into DataFrames, one task per archive, from any file system that Spark supports."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.llm.warc.frames import (
    MAX_RECORD_BYTES,
    CorruptRecordError,
    Frame,
    read_frames,
)
from shelfrank.llm.warc.records import PAGE_ID_FIELD, parse_record
from shelfrank.operators.joins import join_lookup
from shelfrank.sources.scratch import materialize

SUFFIX = ".warc.zst"

_BATCH_BYTES = 1 << 22
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _frame_to_row(archive_path: str, frame: Frame) -> dict:
    row = {
        "archive": archive_path,
        "offset": frame.offset,
        "length": frame.length,
        "error": frame.error,
    }
    if frame.content is not None:
        try:
            row["headers"], row["payload"] = parse_record(frame.content)
        except CorruptRecordError as error:
            row["error"] = str(error)
    return row


def _iter_record_batches(
    archive_path: str, content: bytes, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for frame in read_frames(content, max_record_bytes):
        rows.append(_frame_to_row(archive_path, frame))
        batch_bytes += frame.length + len(frame.content or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path``, one row per record. The result is empty if no files match.

    Each row has the ``archive`` path, the frame's ``offset`` and ``length``, the ``headers`` keyed by lowercase name
    and the ``payload``. If the frame checksum, a required field, the block length or a digest is invalid, or the
    record exceeds ``max_record_bytes``, the row has an ``error`` instead of headers and payload, and reading
    continues. Each task holds one compressed archive (2 GB at most) and a few MB of records in memory.
    """

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(batch["path"], batch["content"]):
                yield from _iter_record_batches(
                    archive_path.as_py(), content.as_py(), max_record_bytes
                )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        decode_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def _get_header(name: str) -> Column:
    return F.col("headers")[name.lower()]


def read_pages(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read one row per response or revisit record, resolving each revisit against the response it references.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``, ``refers_to`` (a revisit's
    original page ID), ``url`` and, if ``with_payload`` is set, ``payload``. Payload columns are null for revisits whose
    response is not under ``path``. A corrupt record fails the job; use ``read_archives`` to list corrupt records.
    """
    corrupt_record_error = F.raise_error(
        F.format_string("%s at byte %d: %s", "archive", "offset", "error")
    )
    payload_columns = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    if with_payload:
        payload_columns["payload"] = F.col("payload")
    records = materialize(
        read_archives(spark, path).select(
            _get_header(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            F.when(F.isnull("error"), _get_header("WARC-Type"))
            .otherwise(corrupt_record_error)
            .alias("record_type"),
            _get_header("WARC-Target-URI").alias("url"),
            _get_header("WARC-Record-ID").alias("record_id"),
            _get_header("WARC-Refers-To").alias("original"),
            *(column.alias(name) for name, column in payload_columns.items()),
        )
    )
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    response_lookup = responses.select(
        F.col("record_id").alias("original"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    )
    originals = response_lookup.join(
        materialize(revisits.select("original").distinct()), "original", "left_semi"
    )
    resolved_revisits = join_lookup(
        revisits.drop(*payload_columns),
        originals.dropDuplicates(["original"]),
        "original",
        "left",
    )
    metadata_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    ]
    pages = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return pages.select(
        *metadata_columns,
        *(name for name in payload_columns if name not in metadata_columns),
    )
