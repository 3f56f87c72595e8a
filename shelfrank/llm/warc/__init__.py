"""Read and write Zstandard-compressed web archives in the WARC format."""

from shelfrank.llm.warc.reading import read_archives, read_pages
from shelfrank.llm.warc.writing import write_archives

__all__ = ["read_archives", "read_pages", "write_archives"]
