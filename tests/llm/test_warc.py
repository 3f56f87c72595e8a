"""Tests for lossless WARC round trips, third-party archives and corruption handling. All records are synthetic."""

import struct
from base64 import b32encode
from hashlib import sha1
from io import BytesIO

import pytest
import zstandard

from shelfrank.llm import queries
from shelfrank.llm.warc import read_archives, read_pages, write_archives
from shelfrank.llm.warc.frames import CorruptRecordError, read_frames
from shelfrank.llm.warc.records import parse_record
from shelfrank.llm.warc.writing import compress_archive
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows


def make_warc_record(payload: bytes) -> bytes:
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI:\r\n http://a.example/\r\nContent-Length: {len(payload)}\r\n"
        f"WARC-Block-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def test_round_trip_preserves_pages_and_deduplicates_large_payloads(
    spark, frame, tmp_path
):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    pages = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate([*EDGE_CASE_TEXTS, "a\r\n\r\nb"])
    ]
    pages += [(page_id, "u", large_html) for page_id in (None, 30, 30, 32, 32)] + [
        (40, "u", small_html),
        (41, "u", small_html),
    ]
    pages += [(50, None, "no url"), (51, "a b\r\nContent-Length: 1", "odd url")]
    write_archives(
        with_conflicting_columns(frame(pages, PAGES_SCHEMA)),
        str(tmp_path / "new"),
        archive_bytes=3_000,
    )

    def make_expected_row(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 32
        type_and_reference = ("revisit", 32) if is_revisit else ("response", None)
        url = {50: "about:blank", 51: "a%20b%0D%0AContent-Length:%201"}.get(
            page_id, url
        )
        return (
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            *type_and_reference,
            url,
            payload,
        )

    assert_rows_equal(
        read_pages(spark, str(tmp_path / "new")),
        [make_expected_row(*page) for page in pages],
    )
    stored_payloads = [
        payload
        for (payload,) in collect_rows(
            read_archives(spark, str(tmp_path / "new")).select("payload")
        )
    ]
    assert stored_payloads.count(large_html.encode()) == 2


def test_archive_job_output_is_readable_by_standard_zstd_decoder(
    spark, sample_tables, tmp_path
):
    pages = queries.archived_pages(spark, sample_tables, str(tmp_path / "new"))
    assert_matches_sql(pages, queries.ARCHIVED_PAGES_SQL, sample_tables)
    (archive,) = (path.read_bytes() for path in tmp_path.glob("new/*.warc.zst"))
    magic, dictionary_size = struct.unpack_from("<II", archive)
    decoder = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive[8 : 8 + dictionary_size])
    )
    content = decoder.stream_reader(BytesIO(archive), read_across_frames=True).read()
    assert magic == 0x184D2A5D
    assert (
        content.count(b"WARC/1.1\r\n")
        == len(list(read_frames(archive)))
        == pages.count()
    )


def test_empty_input_writes_no_records_and_existing_directory_is_rejected(
    spark, frame, tmp_path
):
    write_archives(frame([], PAGES_SCHEMA), str(tmp_path / "new"))
    assert_rows_equal(read_pages(spark, str(tmp_path / "new")), [])
    with pytest.raises(Exception, match="already exists"):
        write_archives(frame([], PAGES_SCHEMA), str(tmp_path / "new"))


def test_reads_compressed_dictionary_and_reports_missing_dictionary():
    records = [make_warc_record(prose(seed).encode()) for seed in range(100)]
    archive = compress_archive(records)
    records_offset = 8 + struct.unpack_from("<II", archive)[1]
    compressed_dict = zstandard.compress(archive[8:records_offset])
    repacked = (
        struct.pack("<II", 0x184D2A5D, len(compressed_dict))
        + compressed_dict
        + archive[records_offset:]
    )
    assert [frame.content for frame in read_frames(repacked)] == records
    assert all(
        "Dictionary" in frame.error for frame in read_frames(archive[records_offset:])
    )


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9.9", "version"),
        (b"Content-Length: 5", b"Content-Length: 4", "does not end"),
        (b"Content-Length: 5", b"Content-Length: 6", "does not end"),
        (b"Content-Length: 5", b"Content-Length: -5", "content-length"),
        (
            b"Content-Length: 5",
            b"Content-Length: 5\r\nContent-Length: 5",
            "content-length",
        ),
        (b"2025-01-02T", b"yesterday", "warc-date"),
        (b"WARC-Record-ID", b"Other", "warc-record-id"),
        (b"WARC-Target-URI", b"Other", "warc-target-uri"),
        (b"warc-type:", b"warc-type", "no field"),
        (b"hello", b"jello", "warc-block-digest"),
        (
            b"WARC-Block-Digest: sha1:",
            b"WARC-Payload-Digest: sha1:A",
            "warc-payload-digest",
        ),
    ],
)
def test_rejects_invalid_headers_and_lengths(old, new, complaint):
    assert parse_record(make_warc_record(b"hello"))[1] == b"hello"
    with pytest.raises(CorruptRecordError, match=complaint):
        parse_record(make_warc_record(b"hello").replace(old, new))


def test_corruption_is_isolated_to_affected_records(spark, tmp_path):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    first, to_corrupt, oversized, last_valid, to_truncate = (
        compress(make_warc_record(data))
        for data in (b"1", b"2", bytes(9_000), b"4", b"5")
    )
    frames = [
        first,
        to_corrupt[:-1] + bytes([to_corrupt[-1] ^ 1]),
        oversized,
        compress(b"no record"),
        last_valid,
        to_truncate[:-9],
    ]
    (tmp_path / "damaged.warc.zst").write_bytes(b"".join(frames))
    records = (
        read_archives(spark, str(tmp_path), max_record_bytes=5_000)
        .orderBy("offset")
        .collect()
    )
    assert [row.payload for row in records] == [b"1", None, None, None, b"4", None]
    assert [row.length for row in records] == list(map(len, frames))
    assert all((row.error is None) == (row.payload is not None) for row in records)
    with pytest.raises(Exception, match=f"damaged.warc.zst at byte {len(first)}"):
        read_pages(spark, str(tmp_path))
