"""The generalized pigeonhole principle for Hamming search (Qin et al., 2018).

Partition the bits and give each partition a threshold of at least -1, such that
``sum(threshold + 1) == max_distance + 1``. Two fingerprints within ``max_distance`` are then within the threshold in
at least one partition. Any such allocation finds every neighbour, so each fingerprint can use its cheapest one: it
skips a partition in which its value is very common, and searches a larger radius in the others.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64

# Exact histograms cover segments of at most this many bits. A bit partition's segments are assumed independent.
PIECE_BITS = 11

# One extra probe costs about as much as verifying this many candidates.
PROBE_COST = 4.0


def extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the given bits of each fingerprint into an integer, with the first as the least significant."""
    values = np.zeros(len(fingerprints), np.int64)
    for position, bit in enumerate(bits):
        values |= (fingerprints >> bit & 1) << position
    return values


def _pieces(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, ceil(len(bits) / PIECE_BITS))


@dataclass(frozen=True)
class BitPartition:
    """A subset of fingerprint ``bits``, with a distance distribution for each of its segments.

    ``shares[segment][value, distance]`` is the fraction of fingerprints at that Hamming distance from ``value``.
    """

    bits: np.ndarray
    shares: list[np.ndarray]

    def costs(self, fingerprints: np.ndarray, n_fingerprints: int) -> np.ndarray:
        """Estimate the cost of searching this partition, per fingerprint and for each threshold starting at -1."""
        distances = range(self.shares[0].shape[1])
        distance_probs = np.eye(1, len(distances)).repeat(len(fingerprints), axis=0)
        for segment, distribution in zip(_pieces(self.bits), self.shares):
            segment_probs = distribution[extract_bits(fingerprints, segment)]
            distance_probs = np.stack(
                [
                    (distance_probs[:, : d + 1] * segment_probs[:, d::-1]).sum(axis=1)
                    for d in distances
                ],
                axis=1,
            )
        probe_counts = np.array(
            [comb(len(self.bits), distance) for distance in distances]
        )
        return np.pad(
            np.cumsum(
                n_fingerprints * distance_probs + PROBE_COST * probe_counts, axis=1
            ),
            ((0, 0), (1, 0)),
        )


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find the cheapest valid thresholds, one row per fingerprint, by dynamic programming over partition ``costs``."""
    n_rows, n_budgets = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, budget::-1] + cost[:, : budget + 1]
            for budget in range(n_budgets)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining_budget = np.full(n_rows, n_budgets - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(n_rows), remaining_budget])
        remaining_budget = remaining_budget - allocations[-1]
    return np.stack([remaining_budget, *reversed(allocations)], axis=1) - 1


def group_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_parts: int
) -> list[np.ndarray]:
    """Group the bits into partitions of near-equal width, given their pairwise ``cooccurrence`` counts.

    Each partition starts with the unassigned bit most correlated with the rest, then greedily adds the bit most
    correlated with its members. This concentrates skew in a few partitions, which threshold allocation can avoid.
    """
    bit_means = np.diag(cooccurrence) / n_fingerprints
    abs_covariance = np.abs(
        cooccurrence / n_fingerprints - np.outer(bit_means, bit_means)
    ) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for width in map(len, np.array_split(range(BITS), n_parts)):
        group: list[int] = []
        while len(group) < width:
            group.append(
                unassigned.pop(
                    abs_covariance[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def _aggregate_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to every batch of fingerprints and sum the resulting fixed-shape arrays."""
    zero_counts = count_fn(np.zeros(0, np.int64)).astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (
                count_fn(batch["fingerprint"].to_numpy()).astype(np.int64)
                for batch in batches
            ),
            zero_counts,
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    partial_counts_df = fingerprints.mapInArrow(
        count_partition, "cell long, count long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), zero_counts.size
    ).reshape(zero_counts.shape)


def _compute_distance_distribution(counts: np.ndarray, max_distance: int) -> np.ndarray:
    """Compute the fraction of a histogram at each Hamming distance from each value, processing one bit at a time."""
    distribution = np.outer(counts / counts.sum(), np.eye(1, max_distance + 1))
    values = np.arange(len(counts))
    for bit in range(PIECE_BITS):
        distribution[:, 1:] += distribution[values ^ (1 << bit), :-1]
    return distribution


def fit_bit_partitions(
    fingerprints: DataFrame, n_fingerprints: int, n_parts: int, max_distance: int
) -> list[BitPartition]:
    """Fit the bit partitions and their distance distributions on all ``n_fingerprints`` distinct fingerprints."""

    def count_bit_pairs(batch: np.ndarray) -> np.ndarray:
        bits = (batch[:, None] >> np.arange(BITS) & 1).astype(float)
        return bits.T @ bits

    groups = group_correlated_bits(
        _aggregate_counts(fingerprints, count_bit_pairs), n_fingerprints, n_parts
    )
    segments = [segment for group in groups for segment in _pieces(group)]

    def count_segment_values(batch: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(extract_bits(batch, segment), minlength=1 << PIECE_BITS)
                for segment in segments
            ]
        )

    distributions = (
        _compute_distance_distribution(counts, max_distance)
        for counts in _aggregate_counts(fingerprints, count_segment_values)
    )
    return [
        BitPartition(group, [next(distributions) for _ in _pieces(group)])
        for group in groups
    ]
