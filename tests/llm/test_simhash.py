"""Tests for SimHash fingerprints, thresholds and near-duplicate groups against a brute-force reference."""

from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfrank.llm import queries
from shelfrank.llm.simhash import drop_near_duplicates, group_near_duplicates
from shelfrank.llm.simhash.links import link_close_fingerprints
from shelfrank.llm.simhash.pigeonhole import allocate_thresholds, fit_bit_partitions
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    ascii_lower,
    assert_preserves_columns,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows


def simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(1, len(words) - 3))
        if words
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(adjacency):
    """Label each node of a symmetric adjacency matrix with the lowest node index in its component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = next_labels
    return labels


def build_hamming_adjacency_matrix(fingerprints, max_distance):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def compute_reference_groups(rows):
    fingerprints = np.array([simhash(text) for _, text, *_ in rows], np.uint64)
    labels = find_connected_components(build_hamming_adjacency_matrix(fingerprints, 4))
    for (doc_id, *_), fingerprint, label in zip(rows, fingerprints, labels):
        member_ids = [rows[member][0] for member in np.flatnonzero(labels == label)]
        yield doc_id, f"{fingerprint:016x}", min(
            (i for i in member_ids if i is not None), default=None
        ), len(member_ids)


def generate_clustered_fingerprints():
    """Generate random fingerprints, a dense cluster, and chains with steps near the Hamming distance limit of 4."""
    rng = np.random.default_rng(1)

    def sample_bit_mask(bits, count):
        return np.bitwise_or.reduce(
            np.uint64(1) << rng.choice(bits, count, replace=False).astype(np.uint64)
        )

    random_values = rng.integers(2**64, size=500, dtype=np.uint64)
    cluster = [
        random_values[0] ^ sample_bit_mask(np.arange(0, 64, 2), rng.integers(1, 9))
        for _ in range(700)
    ]
    chains = random_values[1] ^ np.bitwise_xor.accumulate(
        [sample_bit_mask(64, rng.choice([3, 4, 4, 4, 5])) for _ in range(600)]
    )
    return np.unique(
        np.concatenate(
            [random_values, cluster, chains, np.array([0, 2**63, 2**64 - 1], np.uint64)]
        )
    )


@pytest.mark.parametrize(
    ("distance", "tile_size", "wide_from"),
    [(4, 1 << 15, 1 << 28), (4, 200, 1 << 28), (2, 200, 1 << 28), (4, 600, 0)],
)
def test_edges_produce_same_components_as_brute_force(
    frame, monkeypatch, distance, tile_size, wide_from
):
    monkeypatch.setattr("shelfrank.llm.simhash.links._WIDE_PARTS_FROM", wide_from)
    fingerprints = generate_clustered_fingerprints()
    df = frame(
        [(value,) for value in fingerprints.view(np.int64)], "fingerprint bigint"
    )
    edges = np.array(
        collect_rows(link_close_fingerprints(df, distance, tile_size))
    ).view(np.uint64)
    actual = np.zeros((len(fingerprints),) * 2, bool)
    expected = build_hamming_adjacency_matrix(fingerprints, distance)
    actual[tuple(np.searchsorted(fingerprints, edges).T)] = True
    assert not (actual & ~expected).any() and len(edges) < expected.sum() / 4
    assert np.array_equal(
        find_connected_components(actual | actual.T),
        find_connected_components(expected),
    )


def test_thresholds_minimize_cost_without_false_negatives():
    costs = np.cumsum(
        np.random.default_rng(2).exponential(size=(3, 50, 6)) ** 3, axis=2
    )
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for row, thresholds in enumerate(allocate_thresholds(list(costs))):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), row, allocation].sum(),
        )


def test_correlated_bits_share_a_partition_skipped_by_skewed_fingerprints(frame):
    correlated_bits = range(0, 64, 3)
    fingerprints = np.random.default_rng(3).integers(2**64, size=6_000, dtype=np.uint64)
    fingerprints[:3_000] |= np.uint64(sum(1 << bit for bit in correlated_bits))
    signed = fingerprints.view(np.int64)
    bit_partitions = fit_bit_partitions(
        frame([(value,) for value in signed], "fingerprint bigint"),
        len(fingerprints),
        3,
        4,
    )
    thresholds = allocate_thresholds(
        [partition.costs(signed, len(fingerprints)) for partition in bit_partitions]
    )
    assert set(bit_partitions[0].bits) == set(correlated_bits)
    assert (thresholds[:3_000, 0] == -1).all() and (thresholds[3_000:, 0] >= 0).all()


def test_near_duplicate_job_matches_brute_force(spark, sample_tables):
    rows = collect_rows(queries.read_table(spark, sample_tables, "documents"))
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample_tables),
        compute_reference_groups(rows),
    )


def test_groups_duplicates_and_edge_cases_and_keeps_one_row_per_group(frame):
    original = prose(9, 3_000)
    texts = [
        original,
        original.upper(),
        original.replace(" ", "\n"),
        f"{original} more",
        "É a",
        "é a",
        prose(2),
    ]
    rows = (
        make_documents(texts, 10)
        + make_edge_case_documents()
        + [(None, prose(77), None, None)] * 2
    )
    docs = with_conflicting_columns(frame(rows, DOCUMENTS_SCHEMA))
    expected = list(compute_reference_groups(rows))
    grouped = group_near_duplicates(docs)
    assert [row[2] for row in expected[:6]] == [10, 10, 10, 10, 14, 15]
    assert_rows_equal(
        grouped.select("doc_id", "fingerprint", "component_id", "component_size"),
        expected,
    )
    assert_preserves_columns(grouped, replaced=["fingerprint"])

    deduplicated = drop_near_duplicates(docs)
    assert_rows_equal(
        deduplicated.select("doc_id"),
        [row[:1] for row in set(expected) if row[0] == row[2]],
    )
    assert_preserves_columns(deduplicated)
    assert_rows_equal(group_near_duplicates(frame([], DOCUMENTS_SCHEMA)), [])
