"""Block-max WAND (Ding and Suel, 2011) with a fixed threshold, vectorized across queries.

All posting lists share the same block boundaries, with eight items per block. A block is skipped without reading its
postings if its maximum impacts sum to less than the threshold. In the remaining blocks, each query term has a cursor.
The pivot is the first item at which the cursors' cumulative maximum impacts reach the threshold. Cursors behind the
pivot advance to it, and it is scored only if no cursor had to advance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from shelfrank.llm.batches import Ragged, chunk_by_size, concat_ranges

BLOCK_ITEMS = 8

_CURSORS_AT_ONCE = 1 << 17
_MAX_LANES_PER_BATCH = 1 << 20

# Floating-point sums depend on order, so prune an item only if its bound misses the threshold by more than this.
_ROUNDING_TOLERANCE = 1e-9

# Query indices, item indices and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index in which a term has one entry for each block that it occurs in.

    An entry holds the block index, a bitmask of the items containing the term, their maximum impact, and their
    start offset in ``impacts``.
    """

    terms: pd.Index
    term_offsets: np.ndarray
    blocks: np.ndarray
    members: np.ndarray
    maxima: np.ndarray
    starts: np.ndarray
    impacts: np.ndarray
    block_count: int

    @classmethod
    def build(
        cls, terms: np.ndarray, items: np.ndarray, impacts: np.ndarray
    ) -> "BlockMaxIndex":
        """Build the index. Requires at least one posting and zero-based item indices."""
        order = np.lexsort((items, terms))
        terms, impacts, (blocks, positions) = (
            terms[order],
            impacts[order],
            np.divmod(items[order], BLOCK_ITEMS),
        )
        starts = np.flatnonzero(
            np.r_[True, (terms[1:] != terms[:-1]) | (blocks[1:] != blocks[:-1])]
        )
        vocabulary, first_entries = np.unique(terms[starts], return_index=True)
        return cls(
            terms=pd.Index(vocabulary),
            term_offsets=np.append(first_entries, len(starts)),
            blocks=blocks[starts],
            members=np.add.reduceat(1 << positions, starts).astype(np.uint8),
            maxima=np.maximum.reduceat(impacts, starts),
            starts=starts,
            impacts=impacts,
            block_count=int(blocks.max()) + 1,
        )

    def search(self, queries: Ragged, threshold: float) -> Iterator[Hits]:
        """Yield all hits scoring at least ``threshold``. Each query is a list of distinct indices into ``terms``."""
        first_entries = self.term_offsets[queries.values]
        entry_counts = self.term_offsets[queries.values + 1] - first_entries
        cursor_counts = Ragged(entry_counts, queries.offsets).sums(np.int64)
        for batch in chunk_by_size(
            cursor_counts,
            _CURSORS_AT_ONCE,
            max(1, _MAX_LANES_PER_BATCH // self.block_count),
        ):
            term_slice = slice(
                queries.offsets[batch.start], queries.offsets[batch.stop]
            )
            entries = concat_ranges(first_entries[term_slice], entry_counts[term_slice])
            # A lane is a (query, block) pair.
            first_lanes = np.arange(batch.stop - batch.start) * self.block_count
            lanes = np.repeat(first_lanes, cursor_counts[batch]) + self.blocks[entries]
            is_active = (
                np.bincount(lanes, self.maxima[entries])
                >= threshold - _ROUNDING_TOLERANCE
            )
            cursors = np.flatnonzero(is_active[lanes])
            dense_lane_ids = np.cumsum(is_active) - 1
            query_indices, blocks = np.divmod(
                np.flatnonzero(is_active), self.block_count
            )
            for lane, position, score in self._pivot(
                dense_lane_ids[lanes[cursors]], entries[cursors], threshold
            ):
                yield batch.start + query_indices[lane], blocks[
                    lane
                ] * BLOCK_ITEMS + position, score

    def _pivot(
        self, lanes: np.ndarray, entries: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Advance all cursors through their blocks and yield hits. A cursor is a bitmask of its remaining items."""
        remaining = self.members[entries]
        while len(lanes):
            num_lanes = lanes.max() + 1
            passed_mask = ~remaining & (remaining - np.uint8(1))
            positions = np.bitwise_count(passed_mask)
            bounds = np.bincount(
                lanes * BLOCK_ITEMS + positions,
                self.maxima[entries],
                num_lanes * BLOCK_ITEMS,
            )
            pivots = (
                bounds.reshape(num_lanes, BLOCK_ITEMS).cumsum(axis=1)
                < threshold - _ROUNDING_TOLERANCE
            ).sum(axis=1)
            is_aligned = pivots < BLOCK_ITEMS
            is_aligned[lanes[positions < pivots[lanes]]] = False

            at_pivot = np.flatnonzero(
                positions == np.where(is_aligned, pivots, -1)[lanes]
            )
            postings = self.starts[entries[at_pivot]] + np.bitwise_count(
                self.members[entries[at_pivot]] & passed_mask[at_pivot]
            )
            scores = np.bincount(lanes[at_pivot], self.impacts[postings], num_lanes)
            if len(hits := np.flatnonzero(is_aligned & (scores >= threshold))):
                yield hits, pivots[hits], scores[hits]

            remaining = (
                remaining & (0xFF << (pivots + is_aligned)).astype(np.uint8)[lanes]
            )
            active_cursors = np.flatnonzero(remaining)
            lanes = lanes[active_cursors]
            entries = entries[active_cursors]
            remaining = remaining[active_cursors]
