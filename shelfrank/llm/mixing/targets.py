"""Per-source weights and target word counts for a mixture."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.numbering import with_row_number
from shelfrank.sources.scratch import materialize


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, ordering sources by code point, nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = with_row_number(sources, [F.asc_nulls_last("source")], "place")
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return numbered.select(
        "source", weights[(F.col("place") % len(cycle)).cast("int")].alias("weight")
    )


def with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate ``budget`` by ``weight`` as each source's ``target``, capped at ``max_epochs`` times its size.

    Excess from capped sources is redistributed to the others by weight until none exceeds its cap (water-filling). If
    all are capped, the remaining budget is unused. Each iteration runs one aggregation over ``sources``.
    """
    cap = (F.col("source_size") * max_epochs).cast("double")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        used, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (used or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight
