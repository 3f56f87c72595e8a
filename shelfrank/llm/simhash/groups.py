"""Group near-duplicates as the connected components of documents with similar fingerprints.

Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import pack_row, unpack_row
from shelfrank.llm.removal import anti_join
from shelfrank.llm.simhash.fingerprints import compute_fingerprints
from shelfrank.llm.simhash.links import link_close_fingerprints
from shelfrank.operators.graph import find_component_leaders
from shelfrank.operators.joins import join_lookup
from shelfrank.sources.scratch import materialize


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate detection.

    ``shingle_words`` is the shingle size, and ``max_distance`` is the largest Hamming distance at which fingerprints
    are linked. ``tile_size`` only limits the work per task.
    """

    shingle_words: int = 4
    max_distance: int = 4
    tile_size: int = 1 << 15


def _materialize_fingerprints(
    docs: DataFrame, packed_row: Column, settings: SimHashSettings
) -> DataFrame:
    """Materialize each packed ``row`` with its ``fingerprint`` and a unique sort key, ``seniority``."""
    fingerprinted_df = compute_fingerprints(
        docs,
        settings.shingle_words,
        packed_row,
        F.col("doc_id"),
        F.xxhash64("text").alias("digest"),
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        "digest",
        F.monotonically_increasing_id().alias("row_id"),
    )
    return materialize(
        fingerprinted_df.select("row", "fingerprint", sort_key.alias("seniority"))
    )


def _with_duplicate_groups(df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Add each row's ``group_size`` and ``eldest``, the sort key of its group's canonical row."""
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(
            F.min("seniority").alias("first"), F.count("*").alias("n")
        )
    )
    edges_df = link_close_fingerprints(
        distinct_df.select("fingerprint"), settings.max_distance, settings.tile_size
    )
    leaders_df = find_component_leaders(materialize(edges_df)).withColumnRenamed(
        "node", "fingerprint"
    )
    duplicates_df = distinct_df.join(leaders_df, "fingerprint", "left").filter(
        "n > 1 OR leader IS NOT NULL"
    )
    members_df = materialize(
        duplicates_df.withColumn("leader", F.coalesce("leader", "fingerprint"))
    )
    groups_df = members_df.groupBy("leader").agg(
        F.min("first").alias("eldest"), F.sum("n").alias("group_size")
    )
    group_lookup_df = materialize(
        join_lookup(members_df, groups_df, "leader").select(
            "fingerprint", "eldest", "group_size"
        )
    )
    singleton_defaults = {
        "eldest": F.coalesce("eldest", "seniority"),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    return join_lookup(df, group_lookup_df, "fingerprint", "left").withColumns(
        singleton_defaults
    )


def group_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each text's ``fingerprint`` in hex, its ``component_id`` and the ``component_size`` in rows.

    ``component_id`` is the smallest ``doc_id`` in the component, and is null only if all its ids are null. Null,
    empty and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are preserved, and sharing
    an id does not link rows. Output columns overwrite input columns of the same name; empty input gives empty output.
    """
    return unpack_row(
        _with_duplicate_groups(
            _materialize_fingerprints(docs, pack_row(keep), settings), settings
        ),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("eldest.doc_id").alias("component_id"),
        F.col("group_size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one unchanged row per component, with the smallest ``doc_id``, even if rows are identical."""
    fingerprinted_df = _materialize_fingerprints(docs, pack_row(), settings).withColumn(
        "row_id", F.col("seniority.row_id")
    )
    return anti_join(
        fingerprinted_df,
        _with_duplicate_groups(fingerprinted_df, settings).filter(
            "row_id != eldest.row_id"
        ),
        "row_id",
    ).select("row.*")
