"""The layout of a ``.warc.zst`` file: an optional dictionary in a skippable frame, then one frame per record."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import zstandard

# RFC 8878 defines 16 magic numbers for skippable frames. The WARC convention reserves one for the dictionary.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

MAX_RECORD_BYTES = 1 << 28

_SKIPPABLE_HEADER = "<II"
_READ_BYTES = 1 << 12


class CorruptRecordError(ValueError):
    """Raised when a frame or the record it contains is malformed."""


class Frame(NamedTuple):
    """A byte range of an archive with its decompressed ``content``, or an ``error`` if decoding failed."""

    offset: int
    length: int
    content: bytes | None
    error: str | None


def skippable_header(magic: int, length: int) -> bytes:
    """Build the header for a skippable frame with ``length`` bytes of content."""
    return struct.pack(_SKIPPABLE_HEADER, magic, length)


def _parse_skippable_frame(archive: bytes, offset: int) -> tuple[int, slice] | None:
    """Return the magic number and content slice of the skippable frame at ``offset``, or None if there isn't one."""
    start = offset + struct.calcsize(_SKIPPABLE_HEADER)
    magic, length = struct.unpack(
        _SKIPPABLE_HEADER, archive[offset:start].ljust(start - offset, b"\0")
    )
    if magic not in SKIPPABLE_MAGICS:
        return None
    if start + length > len(archive):
        raise CorruptRecordError("a skippable frame is cut short")
    return magic, slice(start, start + length)


def _decompress(
    archive: bytes, offset: int, codec: zstandard.ZstdDecompressor, max_bytes: int
) -> tuple[bytes, int]:
    """Return one frame's content and end offset, reading in small chunks to guard against decompression bombs."""
    decoder = codec.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (chunk := archive[offset : offset + _READ_BYTES]):
            raise CorruptRecordError("the frame is cut short")
        content += decoder.decompress(chunk)
        offset += len(chunk)
        if len(content) > max_bytes:
            raise CorruptRecordError(f"the frame holds more than {max_bytes} bytes")
    return bytes(content), offset - len(decoder.unused_data)


def _build_dictionary_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the stored dictionary, which may itself be compressed."""
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary, _ = _decompress(
            dictionary, 0, zstandard.ZstdDecompressor(), max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_frames(
    archive: bytes, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Frame]:
    """Decode frames in order. On a corrupt frame, yield its error and resume at the next Zstandard magic number."""
    codec, offset = zstandard.ZstdDecompressor(), 0
    while offset < len(archive):
        try:
            if skippable_frame := _parse_skippable_frame(archive, offset):
                magic, content_slice = skippable_frame
                if magic == DICTIONARY_MAGIC:
                    codec = _build_dictionary_decompressor(
                        archive[content_slice], MAX_RECORD_BYTES
                    )
                end = content_slice.stop
            else:
                content, end = _decompress(archive, offset, codec, max_record_bytes)
                yield Frame(offset, end - offset, content, None)
        except (CorruptRecordError, zstandard.ZstdError) as error:
            next_offset = archive.find(zstandard.FRAME_HEADER, offset + 1)
            end = next_offset if next_offset >= 0 else len(archive)
            yield Frame(offset, end - offset, None, str(error))
        offset = end
