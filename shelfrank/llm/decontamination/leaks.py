"""Detect benchmark contamination by querying an index of test items with each passage and verifying the candidates.

The index is replicated to the documents to avoid shuffling them for the search. It is split into shards of bounded
size, built on the executors. Documents are tokenized only once, regardless of the number of shards.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from math import floor

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfrank.llm.batches import Ragged, map_texts, concat_ranges, sanitize_text
from shelfrank.llm.columns import pack_row, text_or_empty, unpack_row
from shelfrank.llm.decontamination.blocks import (
    serialize,
    read_block,
    build_term_blocks,
    deserialize,
)
from shelfrank.llm.decontamination.items import shard_items, build_bm25_postings
from shelfrank.llm.decontamination.wand import BlockMaxIndex
from shelfrank.llm.terms import Terms, tokenize, hash_ngrams
from shelfrank.operators.joins import join_lookup
from shelfrank.sources.scratch import materialize

_EVIDENCE_FIELDS = {
    "score": pa.float64(),
    "question_overlap": pa.float64(),
    "answer_overlap": pa.float64(),
    "start": pa.int64(),
    "end": pa.int64(),
}
_MATCHES_TYPE = pa.list_(
    pa.struct({"item": pa.int64(), "matched": pa.int64(), **_EVIDENCE_FIELDS})
)

# Index scores are normalized so that each item's minimum leak score is 1. Allow for rounding error.
_THRESHOLD = 1 - 1e-9


@dataclass(frozen=True)
class LeakSettings:
    """Matching criteria for leak detection.

    An item's term matches if it is part of an n-gram of length ``run_terms`` that also occurs in the passage. Shorter
    items are not indexed, as they could match by chance. A leak must match at least ``min_matched_terms`` terms (or
    the whole item) and cover ``min_overlap`` of either the question or both the answer and the item. Each item's
    retrieval threshold is derived from this rule. ``passage_step`` is the minimum stride between passages, in terms.
    """

    run_terms: int = 5
    min_matched_terms: int = 10
    min_overlap: float = 0.5
    passage_step: int = 64
    shard_terms: int = 1_000_000


def _min_leak_score(
    weights: np.ndarray, question_length: int, settings: LeakSettings
) -> float:
    """Return a lower bound on an item's leak score, given each term's impact split across its occurrences."""

    def sum_smallest(part: np.ndarray, count: float) -> float:
        return np.sort(part)[: floor(count)].sum()

    parts = (*np.split(weights, [question_length]), weights)
    question_bound, answer_bound, item_bound = (
        sum_smallest(part, settings.min_overlap * len(part)) for part in parts
    )
    length_bound = sum_smallest(
        weights, max(settings.min_matched_terms, settings.run_terms)
    )
    return max(length_bound, min(question_bound, max(answer_bound, item_bound)))


@dataclass(frozen=True)
class _Shard:
    """An index shard, with each item's key, terms and question length stored by its position in the index.

    The ``weights`` of a term's occurrences in an item sum to its impact. Indexed impacts are normalized by the
    item's minimum leak score, so one threshold applies to all items. ``runs`` holds the items' n-gram hashes.
    """

    keys: np.ndarray
    terms: Ragged
    question_terms: np.ndarray
    weights: Ragged
    runs: pd.Index
    index: BlockMaxIndex
    settings: LeakSettings

    @classmethod
    def build(
        cls, items: pa.Table, postings: pa.Table, settings: LeakSettings
    ) -> "_Shard":
        sorted_items = items.sort_by("item")
        keys = sorted_items["item"].to_numpy()
        question_terms = sorted_items["question_terms"].to_numpy()
        terms = Ragged.from_arrow(sorted_items["terms"])
        item_indices = np.searchsorted(keys, postings["item"].to_numpy())
        posting_terms = postings["term"].to_numpy()
        impacts = postings["impact"].to_numpy()
        posting_indices = pd.MultiIndex.from_arrays(
            [item_indices, posting_terms]
        ).get_indexer(pd.MultiIndex.from_arrays([terms.owners, terms.values]))
        weights = Ragged(
            (impacts / np.bincount(posting_indices))[posting_indices], terms.offsets
        )
        bounds = np.array(
            [
                _min_leak_score(weights[item], size, settings)
                for item, size in enumerate(question_terms)
            ]
        )
        index = BlockMaxIndex.build(
            posting_terms, item_indices, impacts / bounds[item_indices]
        )
        ngrams = np.concatenate(
            [hash_ngrams(terms[item], settings.run_terms) for item in range(len(terms))]
        )
        return cls(
            keys,
            terms,
            question_terms,
            weights,
            pd.Index(np.unique(ngrams)),
            index,
            settings,
        )

    def dump(self) -> bytes:
        """Serialize the shard as plain arrays and numbers, so executors can read it without this package."""
        return serialize(astuple(self))

    @classmethod
    def load(cls, serialized: bytes) -> "_Shard":
        keys, terms, question_terms, weights, ngrams, index, settings = deserialize(
            serialized
        )
        terms, weights = Ragged(*terms), Ragged(*weights)
        return cls(
            keys,
            terms,
            question_terms,
            weights,
            ngrams,
            BlockMaxIndex(*index),
            LeakSettings(*settings),
        )

    def _passages(self, terms: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's document index, start and end. Passages overlap enough for any item to fit in one."""
        overlap = int(self.terms.sizes.max())
        step = max(self.settings.passage_step, overlap)
        counts = np.maximum(1, -((overlap - terms.sizes) // step))
        doc_indices = np.repeat(np.arange(len(terms)), counts)
        starts = terms.offsets[doc_indices] + step * concat_ranges(
            np.zeros_like(counts), counts
        )
        return (
            doc_indices,
            starts,
            np.minimum(starts + step + overlap, terms.offsets[doc_indices + 1]),
        )

    def _retrieve(self, terms: Ragged) -> Iterator[tuple[int, slice, int]]:
        """Yield the document index, passage and item of each candidate leak.

        Queries use only the terms in n-grams shared with some item, since no other term can match.
        """
        doc_indices, starts, ends = self._passages(terms)
        ngram_size = self.settings.run_terms
        match_starts = np.flatnonzero(
            self.runs.get_indexer(hash_ngrams(terms.values, ngram_size)) >= 0
        )
        match_positions = np.unique(match_starts[:, None] + np.arange(ngram_size))
        term_ids = self.index.terms.get_indexer(terms.values[match_positions])
        indexed_positions = match_positions[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        query_starts = np.searchsorted(indexed_positions, starts)
        query_sizes = np.searchsorted(indexed_positions, ends) - query_starts
        passage_keys = np.arange(len(starts) + 1) << 32
        pairs = np.sort(
            np.repeat(passage_keys[:-1], query_sizes)
            | term_ids[concat_ranges(query_starts, query_sizes)]
        )
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        for hits in self.index.search(
            Ragged(pairs & 0xFFFFFFFF, np.searchsorted(pairs, passage_keys)), _THRESHOLD
        ):
            for passage, item, _ in zip(*hits):
                yield doc_indices[passage], slice(starts[passage], ends[passage]), item

    def _verify(self, terms: Terms, passage: slice, item: int) -> dict | None:
        """Return a candidate's score, question and answer overlap, and span, or ``None`` if it is not a leak."""
        ngram_size = self.settings.run_terms
        min_overlap = self.settings.min_overlap
        item_ngrams = hash_ngrams(self.terms[item], ngram_size)
        passage_ngrams = hash_ngrams(terms.hashes.values[passage], ngram_size)
        if set(item_ngrams.tolist()).isdisjoint(passage_ngrams.tolist()):
            return None
        matched = np.convolve(
            np.isin(item_ngrams, passage_ngrams), np.ones(ngram_size, bool)
        )
        question_overlap, answer_overlap = (
            part.mean() if len(part) else 0.0
            for part in np.split(matched, [self.question_terms[item]])
        )
        has_enough_matches = matched.sum() >= min(
            self.settings.min_matched_terms, len(matched)
        )
        if (
            not has_enough_matches
            or max(question_overlap, min(answer_overlap, matched.mean())) < min_overlap
        ):
            return None
        match_starts = passage.start + np.flatnonzero(
            np.isin(passage_ngrams, item_ngrams)
        )
        return {
            "item": self.keys[item],
            "matched": matched.sum(),
            "score": round(
                self.weights[item]
                @ np.isin(self.terms[item], terms.hashes.values[passage]),
                9,
            ),
            "question_overlap": question_overlap,
            "answer_overlap": answer_overlap,
            "start": terms.starts[match_starts[0]],
            "end": terms.ends[match_starts[-1] + ngram_size - 1],
        }

    def search(self, terms: Terms) -> pa.Array:
        """Return each document's verified matches, one per (passage, item) pair."""
        matches = [[] for _ in range(len(terms.hashes))]
        for doc_index, passage, item in self._retrieve(terms.hashes):
            if match := self._verify(terms, passage, item):
                matches[doc_index].append(match)
        return pa.array(matches, _MATCHES_TYPE)


def _text_digest() -> Column:
    """Hash the text for use as a join key. A document's leaks depend only on its text."""
    return F.unhex(F.sha1(text_or_empty())).alias("digest")


def _build_shards(items: DataFrame, settings: LeakSettings) -> DataFrame:
    """Build the shards on the executors and materialize them in shared storage, one serialized ``shard`` per row."""

    def build_shard(item_table: pa.Table, postings: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": [_Shard.build(item_table, postings, settings).dump()]}
        )

    by_shard = items.groupBy("shard").cogroup(
        materialize(build_bm25_postings(items)).groupBy("shard")
    )
    return materialize(by_shard.applyInArrow(build_shard, "shard binary"))


def _search_blocks(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        for serialized_shard, block in zip(batch["shard"], batch["block"]):
            shard = _Shard.load(serialized_shard.as_py())
            for digests, terms in read_block(block):
                matches = shard.search(terms)
                is_contaminated = pc.greater(pc.list_value_length(matches), 0)
                yield pa.record_batch({"digest": digests, "found": matches}).filter(
                    is_contaminated
                )


def _search_shards(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """Return the ``digest`` of each contaminated text, with its per-shard matches in ``found``.

    A single shard is sent to every task and searched during the scan. Multiple shards are cross-joined with
    materialized term blocks.
    """
    matches_type = from_arrow_type(_MATCHES_TYPE).simpleString()
    num_shards = shards.count()
    if num_shards == 0:
        return docs.select(
            _text_digest(), F.array().cast(matches_type).alias("found")
        ).limit(0)
    if num_shards == 1:
        shard = _Shard.load(shards.first()["shard"])
        matches = map_texts(
            lambda texts: shard.search(tokenize(texts)), "text", matches_type
        )
        return (
            docs.select("text", matches.alias("found"))
            .where(F.size("found") > 0)
            .select(_text_digest(), "found")
        )
    blocks = materialize(
        build_term_blocks(
            docs.select(_text_digest(), sanitize_text("text").alias("text"))
        )
    )
    pairs = shards.hint("shuffle_replicate_nl").crossJoin(blocks)
    return pairs.mapInArrow(_search_blocks, f"digest binary, found {matches_type}")


def _find_leaks_by_text(
    docs: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return one row per distinct contaminated text, with its ``digest`` and ``leaks``."""
    sharded_items = shard_items(items, settings.run_terms, settings.shard_terms)
    matches = _search_shards(docs, _build_shards(sharded_items, settings)).select(
        "digest", F.inline("found")
    )
    best_matches = (
        materialize(matches)
        .groupBy("digest", "item")
        .agg(F.max(F.struct("matched", *_EVIDENCE_FIELDS)).alias("best"))
    )
    with_item_ids = join_lookup(
        best_matches, sharded_items.select("item", "item_id"), "item"
    )
    leak = F.struct(
        "item_id", *(F.col("best")[name].alias(name) for name in _EVIDENCE_FIELDS)
    )
    return with_item_ids.groupBy("digest").agg(
        F.sort_array(F.collect_list(leak)).alias("leaks")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: LeakSettings = LeakSettings(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` columns, given test ``items`` with ``item_id``, ``question`` and ``answer``.

    Each leak holds the item ID and, for the passage with the most matched terms, the BM25 ``score``,
    ``question_overlap``, ``answer_overlap`` and zero-based character offsets ``start`` and ``end`` (exclusive). Ties
    go to the last passage. Matching ignores case and punctuation. Null or empty texts have no leaks, and a null
    question or answer is treated as empty, with overlap 0. Duplicate items count once, and duplicate documents get
    the same result. If ``items`` is empty, no document is flagged. Result columns replace input columns of the same
    name; empty input produces empty output.
    """
    leaks = materialize(_find_leaks_by_text(docs, items, settings))
    joined = join_lookup(
        docs.select(pack_row(keep), _text_digest()), leaks, "digest", "left"
    )
    return unpack_row(
        joined,
        F.isnotnull("leaks").alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag, leaving all columns unchanged."""
    contaminated = materialize(
        _find_leaks_by_text(docs, items, settings).select("digest")
    )
    return join_lookup(
        docs.select(pack_row(), _text_digest()), contaminated, "digest", "left_anti"
    ).select("row.*")
