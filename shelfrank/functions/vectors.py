"""Vector operations on array columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vector_size(df: DataFrame, column: str = "features") -> int:
    """Return the vector dimension, assumed equal across rows, or 0 for an empty DataFrame."""
    row = df.select(F.size(column)).first()
    return row[0] if row else 0


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two array columns in double precision, summing from left to right."""
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (total, term) -> total + term)"
    )


def l2_normalize(vector: str) -> Column:
    """Scale an array column to unit L2 norm in double precision. The vector must be nonzero."""
    scaled = f"transform({vector}, value -> value / sqrt(total))"
    return F.expr(
        f"aggregate({vector}, 0D, (total, value) -> total + double(value) * value, total -> {scaled})"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_cols, matrix.ravel())


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Encode matrix rows with values from 0 to 255 as an Arrow binary array."""
    num_rows, num_cols = matrix.shape
    data = pa.py_buffer(matrix.astype(np.uint8).tobytes())
    return pa.Array.from_buffers(pa.binary(num_cols), num_rows, [None, data]).cast(
        pa.binary()
    )


def from_bytes(rows: pa.Array) -> np.ndarray:
    """Decode a non-empty array produced by ``to_bytes`` back into a matrix."""
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(rows)], rows), pa.scalar(b"", rows.type)
    )[0]
    return np.frombuffer(concatenated.as_buffer(), np.uint8).reshape(len(rows), -1)
