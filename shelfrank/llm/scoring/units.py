"""Tokenization, counting and lookup of the units that a model predicts: words or byte n-grams.

A model is a table with one value per unit, and grows with the corpus. Joining every occurrence to it would shuffle
several times the corpus size. Instead, a bounded lookup table of the most frequent units is shipped with each task,
and only the remaining rare occurrences are joined. The sums do not depend on the frequency cutoff.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import (
    Ragged,
    map_texts,
    struct_array,
    chunk_texts,
    utf8_bytes,
    sanitize_text,
)
from shelfrank.operators.joins import join_lookup

# Neither byte occurs in valid UTF-8. The first pads a text's initial context, and the second marks its end.
BEFORE_TEXT = b"\xfe"
END_OF_TEXT = b"\xff"

_MAX_PENDING_COUNTS = 1 << 20
_MAX_BROADCAST_UNIT_BYTES = 64


@dataclass(frozen=True)
class UnitTokenizer:
    """A tokenizer whose ``split`` returns a flat array of units and per-text offsets. Units have type ``sql_type``."""

    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    sql_type: str


def _add_boundary_markers(texts: pa.Array, prefix: bytes, suffix: bytes) -> Ragged:
    return utf8_bytes(
        pc.binary_join_element_wise(
            prefix, pc.ascii_lower(texts).cast(pa.binary()), suffix, b""
        )
    )


def word_tokenizer() -> UnitTokenizer:
    """Return a tokenizer that lowercases ASCII letters, splits on ASCII whitespace and appends an end-of-text token."""

    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        text_bytes = _add_boundary_markers(texts, b"", b" " + END_OF_TEXT + b" ")
        is_word_byte = (text_bytes.values != 0x20) & (
            (text_bytes.values < 0x09) | (text_bytes.values > 0x0D)
        )
        word_bytes = text_bytes.values[is_word_byte]
        word_ends = np.flatnonzero(~is_word_byte[1:][is_word_byte[:-1]]) + 1
        buffers = [
            None,
            pa.py_buffer(np.r_[0, word_ends].astype(np.int32)),
            pa.py_buffer(word_bytes),
        ]
        text_ends = np.flatnonzero(word_bytes[word_ends - 1] == END_OF_TEXT[0]) + 1
        return (
            pa.Array.from_buffers(pa.binary(), len(word_ends), buffers),
            np.r_[0, text_ends],
        )

    return UnitTokenizer(split, "binary")


def byte_tokenizer(depth: int) -> UnitTokenizer:
    """Return a tokenizer that emits one n-gram per byte, including the end-of-text marker.

    Each n-gram is packed into an integer: ``depth`` context bytes, followed by the predicted byte as the lowest.
    """

    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        text_bytes = _add_boundary_markers(texts, BEFORE_TEXT * depth, END_OF_TEXT)
        padded = np.concatenate([np.zeros(7, np.uint8), text_bytes.values])
        byte_windows = np.ndarray(len(text_bytes.values), ">i8", padded, strides=(1,))
        ngrams = (byte_windows & ((1 << 8 * (depth + 1)) - 1))[
            text_bytes.values != BEFORE_TEXT[0]
        ]
        return pa.array(ngrams), text_bytes.offsets - depth * np.arange(
            len(text_bytes.offsets)
        )

    return UnitTokenizer(split, "long")


def count_units(
    docs: DataFrame, tokenizer: UnitTokenizer, is_training: Column
) -> DataFrame:
    """Count each distinct ``unit`` across all texts (``occurrences``) and across the training texts (``count``)."""
    column_names = ["unit", "occurrences", "count"]

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        units, offsets = tokenizer.split(batch["text"])
        encoded = units.dictionary_encode()
        training_flags = batch["is_training"].to_numpy(zero_copy_only=False)
        codes = 2 * encoded.indices.to_numpy() + np.repeat(
            training_flags, np.diff(offsets)
        )
        counts = np.bincount(codes, minlength=2 * len(encoded.dictionary))
        return pa.table(
            [encoded.dictionary, counts[::2] + counts[1::2], counts[1::2]], column_names
        )

    def merge_counts(count_tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(count_tables)
            .group_by("unit", use_threads=False)
            .aggregate([(name, "sum") for name in column_names[1:]])
        )
        return sums.select(["unit", "occurrences_sum", "count_sum"]).rename_columns(
            column_names
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_texts(batch["text"])
        ):
            pending.append(count_batch(chunk))
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                pending = [merge_counts(pending)]
                if len(pending[0]) > _MAX_PENDING_COUNTS // 2:
                    yield from pending.pop().to_batches()
        yield from merge_counts(pending).to_batches() if pending else ()

    texts_df = docs.select(
        sanitize_text("text").alias("text"), is_training.alias("is_training")
    )
    partial_counts_df = texts_df.mapInArrow(
        count_partition, f"unit {tokenizer.sql_type}, occurrences long, count long"
    )
    return partial_counts_df.groupBy("unit").agg(
        *(F.sum(name).alias(name) for name in column_names[1:])
    )


@dataclass(frozen=True)
class UnitModel:
    """A materialized table of ``unit``, ``occurrences``, ``count`` and ``value`` covering every unit in the texts."""

    units: UnitTokenizer
    table: DataFrame

    def sum_frequent(self, limit: int) -> Column:
        """Compute partial scores per text from a lookup table of at most ``limit`` frequent units of bounded length.

        The struct holds the text's ``length`` in units, the number of its frequent units ``known`` from training, the
        ``total`` value of its frequent units, and the ``rare`` units missing from the lookup table.
        """
        short_units_df = self.table.where(
            F.octet_length(F.col("unit").cast("string")) <= _MAX_BROADCAST_UNIT_BYTES
        )
        frequent_units = (
            short_units_df.where(
                F.col("occurrences")
                >= _find_occurrence_threshold(short_units_df, limit)
            )
            .drop("occurrences")
            .toArrow()
        )
        index = pd.Index(frequent_units["unit"].to_numpy())
        split = self.units.split
        # A missing unit gets position -1, which selects the appended zero.
        values = np.append(frequent_units["value"], 0.0)
        is_known = np.append(frequent_units["count"], 0) > 0

        def score_batch(texts: pa.Array) -> pa.StructArray:
            units, offsets = split(texts)
            encoded = units.dictionary_encode()
            positions = index.get_indexer(
                encoded.dictionary.to_numpy(zero_copy_only=False)
            ).take(encoded.indices)
            rare_indices = np.flatnonzero(positions < 0)
            return struct_array(
                length=np.diff(offsets),
                known=Ragged(is_known.take(positions), offsets).sums(np.int64),
                total=Ragged(values.take(positions), offsets).sums(),
                rare=pa.ListArray.from_arrays(
                    np.searchsorted(rare_indices, offsets).astype(np.int32),
                    units.take(rare_indices),
                ),
            )

        return map_texts(
            score_batch,
            "text",
            f"length long, known long, total double, rare array<{self.units.sql_type}>",
        )

    def add_rare(
        self, df: DataFrame, partial_scores_df: DataFrame, score_col: str
    ) -> DataFrame:
        """Add the rare units' contribution to ``score_col`` in ``df``, joining on ``row_id``.

        ``partial_scores_df`` holds the materialized output of ``sum_frequent`` under the same column name.
        """
        rare_units_df = partial_scores_df.select(
            "row_id", F.explode(F.col(score_col)["rare"]).alias("unit")
        )
        # Spark's size estimate for the exploded rows ignores array lengths, so it could broadcast them without the hint.
        grouped_by_row = join_lookup(
            rare_units_df, self.table.hint("merge"), "unit"
        ).groupBy("row_id")
        rare_sums_df = grouped_by_row.agg(
            F.count_if(F.col("count") > 0).alias("known"), F.sum("value").alias("total")
        )
        fields = [
            (F.col(score_col)[field] + F.coalesce(field, F.lit(0))).alias(field)
            for field in ("known", "total")
        ]
        combined_score = F.struct(F.col(score_col)["length"].alias("length"), *fields)
        return (
            df.join(rare_sums_df.hint("merge"), "row_id", "left")
            .withColumn(score_col, combined_score)
            .drop("known", "total")
        )


def _find_occurrence_threshold(counts_df: DataFrame, limit: int) -> int:
    """Return the smallest power of two such that at most ``limit`` units have that many ``occurrences`` or more."""
    bit_length_counts = (
        counts_df.groupBy(F.length(F.bin("occurrences")).alias("digits"))
        .count()
        .collect()
    )
    for bit_length, count in sorted(bit_length_counts, reverse=True):
        if (limit := limit - count) < 0:
            return 1 << bit_length
    return 1
