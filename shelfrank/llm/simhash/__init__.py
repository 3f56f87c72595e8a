"""Near-duplicate detection using SimHash fingerprints and exact Hamming distance search."""

from shelfrank.llm.simhash.groups import (
    SimHashSettings,
    drop_near_duplicates,
    group_near_duplicates,
)

__all__ = ["SimHashSettings", "drop_near_duplicates", "group_near_duplicates"]
