"""Tokenize texts once and store them in compressed blocks for repeated searches."""

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.batches import Ragged, chunk_texts
from shelfrank.llm.terms import Terms, tokenize

# Target block size. An index shard is deserialized once per block, so large blocks amortize that cost.
BLOCK_BYTES = 8 << 20


def serialize(value: object) -> bytes:
    """Pickle and compress a value. Intended only for tables read by the current run."""
    pickled = pickle.dumps(value)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def deserialize(payload: bytes):
    """Decompress and unpickle bytes produced by ``serialize``."""
    return pickle.loads(
        pa.decompress(memoryview(payload)[8:], int.from_bytes(payload[:8]), "zstd")
    )


def _serialize_chunk(digests: pa.Array, terms: Terms) -> bytes:
    codes, vocabulary = pd.factorize(terms.hashes.values)
    codes = codes.astype(np.min_scalar_type(len(vocabulary)))
    lengths = (terms.ends - terms.starts).astype(np.int32)
    gaps = np.diff(terms.ends, prepend=0).astype(np.int32) - lengths
    return serialize(
        (digests.to_pylist(), vocabulary, codes, terms.hashes.offsets, gaps, lengths)
    )


def read_block(block: pa.ListScalar) -> Iterator[tuple[pa.Array, Terms]]:
    """Yield the digests and terms for each chunk of texts in a block."""
    for chunk in block:
        digests, vocabulary, codes, offsets, gaps, lengths = deserialize(chunk.as_py())
        ends = np.cumsum(gaps + lengths)
        yield pa.array(digests, pa.binary()), Terms(
            Ragged(vocabulary[codes], offsets), ends - lengths, ends
        )


def build_term_blocks(texts_df: DataFrame) -> DataFrame:
    """Tokenize rows of ``digest`` and sanitized ``text`` into serialized blocks, one ``block`` per output row."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_bytes = [], 0
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                chunks.append(
                    _serialize_chunk(
                        batch["digest"][chunk], tokenize(batch["text"][chunk])
                    )
                )
                buffered_bytes += len(chunks[-1])
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.record_batch({"block": [chunks]})
                    chunks, buffered_bytes = [], 0
        if chunks:
            yield pa.record_batch({"block": [chunks]})

    return texts_df.mapInArrow(encode_blocks, "block array<binary>")
