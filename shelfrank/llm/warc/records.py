"""Parse and validate a single WARC record (ISO 28500)."""

import hashlib
import re
from base64 import b32encode

from shelfrank.llm.warc.frames import CorruptRecordError

LINE_END = "\r\n"
BLANK_LINE = b"\r\n\r\n"

# Extension field (permitted by the standard) that stores the page's ID in the source table.
PAGE_ID_FIELD = "WARC-Page-ID"

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")

# Required header fields and the patterns their values must match.
_REQUIRED_FIELD_PATTERNS = {
    "warc-type": re.compile(r"[a-z]+"),
    "warc-record-id": re.compile(r"<[^<>\s]+>"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
    ),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_TYPES_REQUIRING_TARGET_URI = (
    "response",
    "request",
    "resource",
    "revisit",
    "conversion",
    "continuation",
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. Repeats are comma-joined, which is invalid for required fields."""
    version, *lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split(
        LINE_END
    )
    if version not in _SUPPORTED_VERSIONS:
        raise CorruptRecordError("the record does not start with a known WARC version")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise CorruptRecordError("a header line names no field")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name, pattern in _REQUIRED_FIELD_PATTERNS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise CorruptRecordError(f"{name} is missing or malformed")
    if (
        fields["warc-type"] in _TYPES_REQUIRING_TARGET_URI
        and "warc-target-uri" not in fields
    ):
        raise CorruptRecordError("warc-target-uri is missing")
    return fields


def _check_digest(fields: dict[str, str], field_name: str, content: bytes) -> None:
    """Verify ``content`` against a hex or Base32 digest field, if it is present and uses a supported algorithm."""
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError(f"{field_name} does not match the content")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields and payload. The payload is the raw body for HTTP messages, else the whole block."""
    header, _, rest = record.partition(BLANK_LINE)
    fields = _parse_fields(header)
    length = int(fields["content-length"])
    if rest[length:] != BLANK_LINE:
        raise CorruptRecordError("the block does not end where content-length says")
    block = payload = rest[:length]
    _check_digest(fields, "warc-block-digest", block)
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(BLANK_LINE)[2]
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload
