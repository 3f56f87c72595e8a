"""64-bit SimHash fingerprints (Charikar, 2002): texts that share most shingles share most bits."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import MAX_CHUNK_BYTES, RUN_ROWS, Ragged, chunk_by_size
from shelfrank.llm.columns import ascii_lower, text_or_empty, split_words


def _majority_bits(hashes: Ragged) -> np.ndarray:
    """Return, for each list, the bits set in more than half of its hashes. Bits are counted one byte at a time."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = hashes.owners * 256
    n_bins = len(hashes) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=n_bins).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in hashes.values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > hashes.sizes[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _vote(hashes: pa.Array) -> pa.Array:
    chunks = chunk_by_size(
        pc.list_value_length(hashes).to_numpy(), MAX_CHUNK_BYTES // 8, RUN_ROWS
    )
    return pa.array(
        np.concatenate(
            [_majority_bits(Ragged.from_arrow(hashes[chunk])) for chunk in chunks]
        )
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int, *passthrough_cols: Column
) -> DataFrame:
    """Return ``passthrough_cols`` and the ``fingerprint`` of every text, as a signed 64-bit integer.

    Shingles are hashed with XXH64 and weighted by frequency. A text shorter than a shingle is treated as a single
    shingle, and a text without words has fingerprint 0.
    """

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(
                " ",
                *(F.get("words", start + offset) for offset in range(shingle_words))
            )
        )

    tokenized_df = docs.select(
        *passthrough_cols, split_words(ascii_lower(text_or_empty())).alias("words")
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    hashes = F.when(F.size("words") > 0, F.transform(starts, hash_shingle)).otherwise(
        F.array()
    )
    return tokenized_df.withColumn(
        "fingerprint", F.arrow_udf(_vote, "long")(hashes)
    ).drop("words")
