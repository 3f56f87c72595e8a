"""Weighted mixing of sources into shuffled shards of equal size."""

from shelfrank.llm.mixing.mixture import MixSettings, Mixture, mix_sources
from shelfrank.llm.mixing.shards import write_shards
from shelfrank.llm.mixing.targets import cyclic_weights

__all__ = ["MixSettings", "Mixture", "cyclic_weights", "mix_sources", "write_shards"]
