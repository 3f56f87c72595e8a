"""Write pages to WARC archives, deduplicating identical payloads with revisit records.

Spark SQL identifies revisits and serializes the records; Python workers only compress them. Output goes through
Spark's own writer, so it works on any supported file system and task retries leave no orphaned files.
"""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import text_or_empty
from shelfrank.llm.warc.frames import (
    DICTIONARY_MAGIC,
    SKIPPABLE_MAGICS,
    skippable_header,
)
from shelfrank.llm.warc.reading import SUFFIX
from shelfrank.llm.warc.records import BLANK_LINE, LINE_END, PAGE_ID_FIELD
from shelfrank.operators.joins import join_lookup
from shelfrank.sources.scratch import materialize
from shelfrank.sources.storage import resolve

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 25
UNKNOWN_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Each archive's compression dictionary is trained on the leading bytes of a sample of its records.
_DICTIONARY_BYTES = 1 << 15
_DICTIONARY_SAMPLES = 256
_SAMPLE_BYTES = 1 << 12


def _record_id(page: Column) -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference its response without looking up the record."""
    name_hash = F.md5(F.to_json(F.struct(page.alias("page"), "digest")))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``payload``, ``digest`` and ``original`` page (null unless it is a revisit)."""
    url = F.coalesce(F.nullif(F.col("url"), F.lit("")), F.lit(UNKNOWN_URL))
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.struct("page_id", url.alias("url")).alias("page"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    by_digest = hashed_pages.filter(
        F.octet_length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    duplicates = by_digest.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    is_revisit = ~F.col("page.page_id").eqNullSafe(F.col("original.page_id"))
    joined = join_lookup(
        hashed_pages, materialize(duplicates.drop("copies")), "digest", "left"
    )
    return joined.withColumn("original", F.when(is_revisit, F.col("original")))


def _serialize_record(captured_at: datetime) -> Column:
    """Serialize each row as a binary WARC record. Revisits keep the HTTP header and omit the body."""
    is_revisit = F.isnotnull("original")
    http_header = F.format_string(_HTTP_HEAD, F.octet_length("payload")).cast("binary")
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page")),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("page.url"),
        PAGE_ID_FIELD: F.col("page.page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"))),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    warc_header = F.concat_ws(LINE_END, F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(
        warc_header, F.lit(BLANK_LINE), http_header, body, F.lit(BLANK_LINE)
    )


def compress_archive(records: Sequence[bytes]) -> bytes:
    """Compress each record into a checksummed frame. Prepend a dictionary if there is enough data to train one."""
    samples = [
        record[:_SAMPLE_BYTES]
        for record in records[:: 1 + len(records) // _DICTIONARY_SAMPLES]
    ]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, f=16
        )
        dictionary_frame = (
            skippable_header(DICTIONARY_MAGIC, len(dictionary)) + dictionary.as_bytes()
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    codec = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dictionary_frame, *map(codec.compress, records)])


def _chunk_records(
    batches: Iterator[pa.RecordBatch], archive_bytes: int
) -> Iterator[list[bytes]]:
    records, chunk_bytes = [], 0
    for record in (value.as_py() for batch in batches for value in batch[0]):
        records.append(record)
        chunk_bytes += len(record)
        if chunk_bytes >= archive_bytes:
            yield records
            records, chunk_bytes = [], 0
    if records:
        yield records


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to archives in ``output_dir``, which must not exist.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the highest ID becomes the response and the rest become revisits. Null IDs sort lowest,
    and rows tied for the highest ID are all responses. Whitespace in URLs is percent-encoded, and missing URLs default
    to ``about:blank``. Archives roll over at a record boundary after about ``archive_bytes`` of uncompressed records.
    Other columns are ignored, and empty input writes no records.
    """
    # The text writer appends a newline to every value. This header wraps it in a skippable frame.
    trailer = skippable_header(SKIPPABLE_MAGICS[0], 1)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_records(batches, archive_bytes):
            yield pa.record_batch({"archive": [compress_archive(chunk) + trailer]})

    records = _with_originals(pages, min_revisit_bytes).select(
        _serialize_record(captured_at or datetime.now(UTC)).alias("record")
    )
    archives = records.mapInArrow(compress_partition, "archive binary").select(
        F.col("archive").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\n"
    )
    file_system, output_path = resolve(pages.sparkSession, output_dir)
    for part_path in (
        status.getPath() for status in file_system.listStatus(output_path)
    ):
        if part_path.getName().endswith(".txt"):
            _, archive_path = resolve(
                pages.sparkSession, part_path.toString().removesuffix(".txt") + SUFFIX
            )
            if not file_system.rename(part_path, archive_path):
                raise OSError(f"could not rename {part_path.toString()}")
