"""Remove rows by key with an anti join, avoiding a shuffle of the texts where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import join_lookup
from shelfrank.sources.scratch import materialize

# Keys are row numbers or 20-byte digests, so this many take under 100 MB per executor.
MAX_BROADCAST_KEYS = 1 << 20


def anti_join(
    df: DataFrame,
    excluded_df: DataFrame,
    key: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in ``excluded_df``.

    The distinct keys are counted eagerly. Up to ``max_broadcast_keys`` are broadcast; larger sets fall back to a
    shuffle join, with the same result.
    """
    keys_df = materialize(excluded_df.select(key).distinct())
    if keys_df.count() <= max_broadcast_keys:
        return df.join(F.broadcast(keys_df), key, "left_anti").select(*df.columns)
    return join_lookup(df, keys_df, key, "left_anti")
