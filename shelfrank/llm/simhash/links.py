"""Link all fingerprints within a given Hamming distance, working in tiles of bounded size.

A subset of each bit partition's bits forms the cell key. In every bit partition, a fingerprint is indexed in its own
cell and probes the cells within its threshold; the remaining radius is used to search the partition's other bits
inside the task. Skewed cells are split into a grid of tiles. Each tile emits only a spanning forest of its verified
pairs, so a large group of near-duplicates yields a few edges per member instead of all its pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import chunk_by_size, concat_ranges
from shelfrank.llm.simhash.pigeonhole import (
    BITS,
    BitPartition,
    allocate_thresholds,
    extract_bits,
    fit_bit_partitions,
)
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.sizing import compute_task_count
from shelfrank.sources.scratch import materialize

# Three 21-bit partitions need few probes. At this many fingerprints or more, collisions are so frequent that two
# 32-bit partitions are cheaper. The connected components are the same either way.
_WIDE_PARTS_FROM = 1 << 28

_MAX_PAIRS_PER_BATCH = 1 << 19
_INDEX_ENTRY_RADIUS = -1
_ENTRY_SCHEMA = "part long, cell long, radius long, fingerprint long"


def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all masks of ``width`` bits with at most ``radius`` bits set."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def _iter_probe_batches(
    radii: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches pairing each index with every bit-flip mask within its radius. Skip negative radii."""
    for radius in np.unique(radii[radii >= 0]):
        indices = np.flatnonzero(radii == radius)
        masks = _bit_flip_masks(width, radius)
        for chunk in chunk_by_size(
            np.full(len(indices), len(masks)), _MAX_PAIRS_PER_BATCH
        ):
            yield np.repeat(indices[chunk], len(masks)), np.tile(
                masks, len(indices[chunk])
            )


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> list[np.ndarray]:
    """Merge the union-find sets of the two nodes in each column of ``pairs``, and return one edge per merge.

    ``roots`` is updated in place with full path compression, so every node points directly to its root.
    """
    spanning_edges = []
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        min_roots = roots[pairs].min(axis=0)
        max_roots = roots[pairs].max(axis=0)
        np.minimum.at(roots, max_roots, min_roots)
        merged_indices = np.flatnonzero(roots[max_roots] == min_roots)
        spanning_edges.append(
            pairs[
                :,
                merged_indices[
                    np.unique(max_roots[merged_indices], return_index=True)[1]
                ],
            ]
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
    return spanning_edges


@dataclass(frozen=True)
class _HammingSearch:
    """Multi-index Hamming search. The cell key is each bit partition's last ``cell_bits`` bits, its least correlated."""

    parts: list[BitPartition]
    population: int
    cell_bits: int
    max_distance: int

    def _inner_and_cell_bits(self, part_index: int) -> list[np.ndarray]:
        bits = self.parts[part_index].bits
        return np.split(bits, [len(bits) - self.cell_bits])

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entries, and its probe entries with their remaining search ``radius``."""

        def build_batch(part_index: int, *columns: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch(
                [np.full(len(columns[0]), part_index), *columns],
                ["part", "cell", "radius", "fingerprint"],
            )

        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            allocation = allocate_thresholds(
                [part.costs(fingerprints, self.population) for part in self.parts]
            )
            for part_index, thresholds in enumerate(allocation.T):
                cells = extract_bits(
                    fingerprints, self._inner_and_cell_bits(part_index)[1]
                )
                yield build_batch(
                    part_index,
                    cells,
                    np.full(len(cells), _INDEX_ENTRY_RADIUS),
                    fingerprints,
                )
                for probe_indices, masks in _iter_probe_batches(
                    thresholds, self.cell_bits
                ):
                    yield build_batch(
                        part_index,
                        cells[probe_indices] ^ masks,
                        thresholds[probe_indices] - np.bitwise_count(masks),
                        fingerprints[probe_indices],
                    )

    def forest(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs and return a spanning forest of those within ``max_distance``."""
        inner_bits = self._inner_and_cell_bits(tile["part"][0].as_py())[0]
        radii = tile["radius"].to_numpy()
        nodes, node_ids = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
        inner_keys = extract_bits(nodes, inner_bits)
        roots = np.arange(len(nodes))
        indexed_nodes = node_ids[radii == _INDEX_ENTRY_RADIUS]
        edges = [np.empty((2, 0), np.int64)]
        indexed_nodes = indexed_nodes[np.argsort(inner_keys[indexed_nodes])]
        bucket_keys, starts, sizes = np.unique(
            inner_keys[indexed_nodes], return_index=True, return_counts=True
        )
        for probe_indices, masks in _iter_probe_batches(radii, len(inner_bits)):
            bucket_ids = (
                pc.index_in(
                    inner_keys[node_ids[probe_indices]] ^ masks, pa.array(bucket_keys)
                )
                .fill_null(-1)
                .to_numpy()
            )
            probe_nodes = node_ids[probe_indices[bucket_ids >= 0]]
            bucket_ids = bucket_ids[bucket_ids >= 0]
            for chunk in chunk_by_size(sizes[bucket_ids], _MAX_PAIRS_PER_BATCH):
                counts = sizes[bucket_ids[chunk]]
                left = np.repeat(probe_nodes[chunk], counts)
                right = indexed_nodes[concat_ranges(starts[bucket_ids[chunk]], counts)]
                is_match = (
                    np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                    <= self.max_distance
                )
                edges += _union_pairs(
                    roots, np.stack([left[is_match], right[is_match]])
                )
        return pa.table(list(nodes[np.hstack(edges)]), ["node", "neighbour"])


def _in_tiles(entries_df: DataFrame, tile_size: int) -> DataFrame:
    """Split each cell into a grid of tiles to limit skew.

    Index entries are hashed to a ``row`` and replicated across columns; probe entries are hashed to a ``column`` and
    replicated across rows.
    """
    is_index_entry = F.col("radius") == _INDEX_ENTRY_RADIUS

    def count_splits(entry_count: Column) -> Column:
        return F.ceil(entry_count / tile_size)

    def explode_tile_indices(should_hash: Column, count_col: str) -> Column:
        hashed_index = F.array(F.pmod(F.xxhash64("fingerprint"), F.col(count_col)))
        return F.explode(
            F.when(should_hash, hashed_index).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    grid_dimensions = count_splits(F.count_if(is_index_entry)).alias(
        "rows"
    ), count_splits(F.count_if(~is_index_entry) / 4).alias("columns")
    grids_df = materialize(
        entries_df.groupBy("part", "cell")
        .agg(*grid_dimensions)
        .filter("rows > 0 AND columns > 0")
    )
    joined_df = join_lookup(entries_df, grids_df, ["part", "cell"])
    tiled_df = joined_df.withColumn(
        "row", explode_tile_indices(is_index_entry, "rows")
    ).withColumn("column", explode_tile_indices(~is_index_entry, "columns"))
    return tiled_df.drop("rows", "columns")


def link_close_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and unique on ``fingerprint``. A tile holds at most about ``tile_size`` index
    entries and four times as many probe entries.
    """
    spark = fingerprints.sparkSession
    n_fingerprints = fingerprints.count()
    if n_fingerprints == 0:
        return fingerprints.selectExpr(
            "fingerprint AS node", "fingerprint AS neighbour"
        )
    parts = fit_bit_partitions(
        fingerprints,
        n_fingerprints,
        3 if n_fingerprints < _WIDE_PARTS_FROM else 2,
        max_distance,
    )
    cell_bits = min(
        (3 * n_fingerprints // (2 * tile_size)).bit_length(), BITS // len(parts)
    )
    search = _HammingSearch(parts, n_fingerprints, cell_bits, max_distance)
    entries_df = materialize(fingerprints.mapInArrow(search.entries, _ENTRY_SCHEMA))
    tile_keys = ["part", "cell", "row", "column"]
    n_tasks = compute_task_count(spark, entries_df.count(), tile_size, 64 * tile_size)
    tiles = (
        _in_tiles(entries_df, tile_size)
        .repartition(n_tasks, *tile_keys)
        .groupBy(*tile_keys)
    )
    return tiles.applyInArrow(
        lambda tile: search.forest(tile), "node long, neighbour long"
    )
