"""Sampling of whole documents to meet each source's target word count.

A source's documents are concatenated in random order, repeated as needed to reach its target, and split into
equal-sized blocks. Each document is assigned to the block containing its midpoint. The splitting tree determines how
many blocks of each source a shard gets, and a permutation determines which ones. These steps use only document sizes;
the payload columns are joined back at the end.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.columns import (
    null_safe_key,
    pack_row,
    text_or_empty,
    unpack_row,
    split_words,
)
from shelfrank.llm.mixing.splitting_tree import MAX_BLOCKS, split_quotas
from shelfrank.llm.mixing.targets import with_targets
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.numbering import with_row_number, with_running_offset
from shelfrank.sources.scratch import materialize


@dataclass(frozen=True)
class MixSettings:
    """The word budget is ``total_share`` times the input word count; a document is used up to ``max_epochs`` times."""

    total_share: float = 1.5
    max_epochs: int = 2
    shard_words: int = 1 << 23
    min_shards: int = 16
    blocks_per_shard: int = 512
    seed: int = 42


@dataclass(frozen=True)
class Mixture:
    """Input ``rows`` with word counts, per-source ``targets``, and one sample in ``draws`` for each use of a row."""

    rows: DataFrame
    targets: DataFrame
    draws: DataFrame

    def documents(self) -> DataFrame:
        """Return one row per sample with its ``epoch``, ``shard`` and shuffled ``position``, all zero-based.

        These columns define the order. Rows are left unsorted so each text is shuffled once, however often sampled.
        """
        window = Window.partitionBy("shard").orderBy(
            F.xxhash64("ticket", "epoch", "offset"), "source", "offset"
        )
        samples = self.draws.withColumn("position", F.row_number().over(window) - 1)
        return unpack_row(
            samples.join(self.rows.select("row_id", "row"), "row_id"),
            "epoch",
            "shard",
            "position",
        )

    def usage(self) -> DataFrame:
        """Return each input row with ``size``, ``source_size``, ``target``, words sampled (``taken``) and ``shards``."""
        shards_by_row = self.draws.groupBy("row_id").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        enriched = join_lookup(
            self.rows.join(shards_by_row, "row_id", "left"), self.targets, "source"
        )
        shards = F.coalesce("shards", F.array().cast("array<int>"))
        sampled_words = (F.col("size") * F.size(shards)).alias("taken")
        return unpack_row(
            enriched,
            "size",
            "source_size",
            "target",
            sampled_words,
            shards.alias("shards"),
        )


def _assign_samples_to_blocks(
    rows: DataFrame, targets: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Return one row per sample with its assigned ``block`` within the source."""
    sizes = rows.filter("size > 0").drop("row")
    offsets = with_running_offset(
        sizes, ["ticket", "row_id"], "size", "offset", within=["source"]
    )
    epochs = join_lookup(offsets, targets, "source").withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    )
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("offset") + F.col("size") / 2
    )
    block = F.floor(midpoint / block_words).alias("block")
    return epochs.filter(midpoint < F.col("target")).select(
        "row_id", "source", "ticket", "offset", "epoch", block
    )


def _assign_blocks_to_shards(
    targets: DataFrame, block_words: int, num_shards: int, seed: int
) -> DataFrame:
    """Assign each block to a ``shard``. Numbering a source's slots in random order gives each a distinct block."""
    quotas = targets.filter("target > 0").select(
        "source", F.ceil(F.col("target") / block_words).alias("blocks")
    )
    slot = F.explode(F.sequence(F.lit(1), "blocks")).alias("place")
    slots = materialize(split_quotas(quotas, num_shards, seed)).select(
        "source", "shard", slot
    )
    sort_keys = [F.xxhash64(F.lit(seed), "source", "shard", "place"), "shard", "place"]
    return with_row_number(slots, sort_keys, "block", within=["source"]).drop("place")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    keep: Sequence[str] | None = None,
) -> Mixture:
    """Mix documents (``doc_id``, ``text``, ``source``) according to ``weights`` (``source``, ``weight``).

    Each source's sampled word count is within half a document of its target. Sampling is deterministic for a given
    seed and input, regardless of partitioning. Null is treated as a regular source. Sources without a positive weight
    are excluded, as are null, empty and blank texts. Duplicate rows are sampled independently, and texts longer than
    a block are not split. Output columns overwrite input columns of the same name; empty input gives empty output.
    """
    rows = materialize(
        docs.select(
            pack_row(keep),
            F.monotonically_increasing_id().alias("row_id"),
            null_safe_key("source").alias("source"),
            F.size(split_words(text_or_empty())).cast("long").alias("size"),
            F.xxhash64(F.lit(settings.seed), "doc_id", "text").alias("ticket"),
        )
    )
    by_source = weights.filter("weight > 0").groupBy(
        null_safe_key("source").alias("source")
    )
    source_weights = by_source.agg(F.max("weight").alias("weight"))
    source_sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(source_weights, "source", "left").fillna({"weight": 0})
    )
    budget = settings.total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = with_targets(sources, budget, settings.max_epochs)

    num_shards = max(settings.min_shards, ceil(budget / settings.shard_words))
    block_words = max(
        1, ceil(budget / min(num_shards * settings.blocks_per_shard, MAX_BLOCKS))
    )
    samples = _assign_samples_to_blocks(rows, targets, block_words, settings.max_epochs)
    block_shards = _assign_blocks_to_shards(
        targets, block_words, num_shards, settings.seed
    )
    return Mixture(rows, targets, samples.join(block_shards, ["source", "block"]))
