"""Represent chunks of whole texts as flat NumPy arrays for executor-side processing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Limit chunk size so a kernel's arrays fit in the CPU cache. An oversized text gets its own chunk.
MAX_CHUNK_BYTES = 1 << 20
RUN_ROWS = 512


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_by_size(
    sizes: np.ndarray, max_total: int, max_count: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices with total size at most ``max_total``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        num_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_total, side="right"))
            - 1
            - start
        )
        end = start + max(1, min(num_within_limit, max_count or num_within_limit))
        yield slice(start, end)
        start = end


@dataclass(frozen=True)
class Ragged:
    """Ragged array of variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list array without nulls."""
        return cls(
            pc.list_flatten(lists).to_numpy(),
            sizes_to_offsets(pc.list_value_length(lists).to_numpy()),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        """Return the sum of each list, with 0 for empty lists."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes. Texts must be non-null."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> Ragged:
    """Return each text's Unicode code points. Texts must be non-null."""
    decoded = utf8_bytes(texts).values.tobytes().decode()
    return Ragged(
        np.frombuffer(decoded.encode("utf-32-le"), "<u4"),
        sizes_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into chunks bounded by byte size and row count."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), MAX_CHUNK_BYTES, RUN_ROWS)


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for kernels by mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``kernel`` to a text column in bounded chunks. The kernel must return one value per text."""

    @F.arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(texts[chunk]) for chunk in chunk_texts(texts)])

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again when filtering on its result.
    return apply_kernel.asNondeterministic()(sanitize_text(text))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
