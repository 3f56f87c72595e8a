"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), implemented with aggregations and joins.

A byte is decomposed into eight binary decisions, each identified by the preceding bits. Every decision has a context
tree, in which a node's children extend its context by one byte. A node's weighted probability is the mean of its
Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities. It depends only on
counts, not on input order, so the tree is built level by level. A prediction mixes the estimates along its path:
each node's mixing weight is the fraction of its weighted probability that comes from its KT estimate, and the
remaining weight goes to its descendants.
"""

from math import log, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.sources.scratch import materialize

# The context and the predicted byte must fit in one positive 64-bit integer.
MAX_DEPTH = 6


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at ``x + 8`` where it is accurate to twelve digits."""
    shifted, product = x + 8, x
    for step in range(1, 8):
        product = product * (x + step)
    square = shifted * shifted
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / square) / square) / square
    ) / shifted
    return (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + log(2 * pi) / 2
        + series
        - F.log(product)
    )


def _explode_bits(ngrams: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows, one per ``bit`` of the predicted byte.

    The ``node`` key packs the context, a sentinel 1 bit and the preceding bits of that byte.
    """
    symbol = F.col("unit").bitwiseAND(0xFF)
    bit_position = F.col("place")
    bit_prefix = F.call_function("shiftright", symbol + 0x100, bit_position + 1)
    exploded_df = ngrams.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(7))))
    return exploded_df.withColumns(
        {
            "node": F.col("unit") - symbol + bit_prefix,
            "bit": F.getbit("unit", bit_position),
        }
    )


def _ancestor_key(depth: int) -> Column:
    return F.col("node").bitwiseAND((1 << 8 * (depth + 1)) - 1)


def _with_weighted_probability(nodes_df: DataFrame) -> DataFrame:
    """Add each node's ``weighted`` log probability and the mixing weight (``share``) of its KT estimate."""
    zeros, ones = F.col("zeros"), F.col("ones")
    log_kt_estimate = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - log(pi)
    )
    abs_diff = F.abs(F.col("own") - F.col("below"))
    log_sum_exp = F.greatest("own", "below") + F.log1p(F.exp(-abs_diff))
    # Leaves have no children, so they fall back to the KT estimate alone.
    weighted = F.coalesce(log_sum_exp - log(2), "own")
    mixing_weight = F.coalesce(F.exp(F.col("own") - log_sum_exp), F.lit(1.0))
    return nodes_df.withColumn("own", log_kt_estimate).select(
        "node",
        "zeros",
        "ones",
        weighted.alias("weighted"),
        mixing_weight.alias("share"),
    )


def _build_tree_levels(ngrams: DataFrame, depth: int) -> list[DataFrame]:
    """Build the tree bottom-up and return one DataFrame of weighted nodes per level, roots first."""
    bit, count = F.col("bit"), F.col("count")
    bit_counts = F.sum(count * (1 - bit)).alias("zeros"), F.sum(count * bit).alias(
        "ones"
    )
    leaves_df = (
        _explode_bits(ngrams)
        .groupBy("node")
        .agg(*bit_counts)
        .withColumn("below", F.lit(None).cast("double"))
    )
    levels = [materialize(_with_weighted_probability(leaves_df))]
    for parent_depth in reversed(range(depth)):
        child_sums = (
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("weighted").alias("below"),
        )
        levels.insert(
            0,
            materialize(
                _with_weighted_probability(
                    levels[0]
                    .groupBy(_ancestor_key(parent_depth).alias("node"))
                    .agg(*child_sums)
                )
            ),
        )
    return levels


def _compute_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's probabilities of a ``zero`` and a ``one`` bit. A node has at most 256 children."""
    weight = F.col("left") * F.col("share") / (F.col("zeros") + F.col("ones") + 1)
    mixture_cols = (
        (F.col("zero") + weight * (F.col("zeros") + 0.5)).alias("zero"),
        (F.col("one") + weight * (F.col("ones") + 0.5)).alias("one"),
        (F.col("left") * (1 - F.col("share"))).alias("left"),
    )
    mixture_df = (
        levels[0]
        .withColumns({"zero": F.lit(0.0), "one": F.lit(0.0), "left": F.lit(1.0)})
        .select("node", *mixture_cols)
    )
    for parent_depth, nodes_df in enumerate(levels[1:]):
        parents_df = mixture_df.withColumnRenamed("node", "parent").hint("merge")
        mixture_df = (
            nodes_df.withColumn("parent", _ancestor_key(parent_depth))
            .join(parents_df, "parent")
            .select("node", *mixture_cols)
        )
    return mixture_df


def compute_ngram_log_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``value``, the log10 probability of each ``unit``'s last byte given the preceding ``depth`` bytes.

    The tree is trained on each n-gram's ``count``. An n-gram with count 0 does not affect it but is still scored.
    """
    # Spark estimates the exploded bits' size from the compressed n-gram file and would broadcast them without the hint.
    scored_bits_df = _explode_bits(ngrams).join(
        _compute_leaf_probabilities(_build_tree_levels(ngrams, depth)).hint("merge"),
        "node",
    )
    probability = F.when(F.col("bit") == 1, F.col("one")).otherwise(F.col("zero"))
    return scored_bits_df.groupBy(ngrams.columns).agg(
        F.sum(F.log10(probability)).alias("value")
    )
