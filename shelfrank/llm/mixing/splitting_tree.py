"""Allocation of each source's blocks to shards, equivalent to a global shuffle without performing one.

After a uniform shuffle of all blocks, the per-source counts in the first half of the shards follow a multivariate
hypergeometric distribution. Sampling these counts and recursing into each half gives every shard its quotas. The
quotas sum exactly, both per source and per shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# NumPy's sampler requires a population below one billion; this leaves headroom for rounding up each source's quota.
MAX_BLOCKS = 500_000_000

# Number of tree levels a task processes before Spark redistributes the subtrees across new tasks.
LEVELS_PER_PASS = 8


def _split_subtree(
    shards: range, block_counts: np.ndarray, depth: int, seed: int
) -> Iterator[tuple[range, np.ndarray]]:
    """Recursively bisect ``shards`` and the per-source ``block_counts``, yielding the nodes ``depth`` levels down."""
    if depth == 0 or len(shards) == 1:
        yield shards, block_counts
        return
    mid = len(shards) // 2
    rng = np.random.default_rng([seed, shards.start, shards.stop])
    left_counts = rng.multivariate_hypergeometric(
        block_counts, int(block_counts.sum()) * mid // len(shards)
    )
    yield from _split_subtree(shards[:mid], left_counts, depth - 1, seed)
    yield from _split_subtree(shards[mid:], block_counts - left_counts, depth - 1, seed)


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split the ``blocks`` of each ``source`` into ``blocks`` per ``shard``; shard sizes differ by at most one block.

    A task holds one count per source and node. Each node seeds its own generator, so task retries are deterministic.
    """

    def split_node(node: pa.Table) -> pa.Table:
        node = node.sort_by("source")
        shards = range(node["shard"][0].as_py(), node["end"][0].as_py())
        tables = []
        for subrange, block_counts in _split_subtree(
            shards, node["blocks"].to_numpy(), LEVELS_PER_PASS, seed
        ):
            nonzero = np.flatnonzero(block_counts)
            bounds = np.full(len(nonzero), subrange.start), np.full(
                len(nonzero), subrange.stop
            )
            tables.append(
                pa.table(
                    [node["source"].take(nonzero), block_counts[nonzero], *bounds],
                    node.column_names,
                )
            )
        return pa.concat_tables(tables)

    nodes = quotas.select(
        "source", "blocks", F.lit(0).alias("shard"), F.lit(num_shards).alias("end")
    )
    for _ in range(0, (num_shards - 1).bit_length(), LEVELS_PER_PASS):
        nodes = nodes.groupBy("shard").applyInArrow(
            split_node, "source string, blocks long, shard long, end long"
        )
    return nodes.select("source", F.col("shard").cast("int"), "blocks")
