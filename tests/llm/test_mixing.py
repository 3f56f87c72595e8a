"""Test source targets against a reference implementation, the splitting tree's distribution, and mix invariants."""

from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from shelfrank.llm import queries
from shelfrank.llm.mixing import MixSettings, cyclic_weights, mix_sources
from shelfrank.llm.mixing.splitting_tree import split_quotas
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    assert_preserves_columns,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows

QUOTAS_SCHEMA = "source string, blocks bigint"


def compute_reference_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    budget, capped_targets = 1.5 * sum(source_sizes.values()), {}
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            sources_over_cap := [
                source
                for source in allocations
                if allocations[source] > 2 * source_sizes[source]
            ]
        ):
            return capped_targets | allocations
        for source in sources_over_cap:
            capped_targets[source] = 2.0 * source_sizes[source]
            budget -= capped_targets[source]
            del weights[source]


def assert_fills_targets(usage, rows):
    """Assert that each source meets its word target to within half of its longest document.

    ``usage`` holds each document's ID, source, size, source size, target and sampled word count.
    """
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = compute_reference_targets(source_sizes)
    table = usage.toArrow()
    expected = [
        (doc_id, source, len(split_words(text)), source_sizes[source], targets[source])
        for doc_id, text, _, source in rows
    ]
    assert_rows_equal(table.drop_columns("taken"), expected)
    for _, source, size, _, _, sampled_words in collect_rows(table):
        assert sampled_words in (0, size, 2 * size)
        sampled_sizes[source] += sampled_words
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )


def test_job_meets_every_source_target(spark, sample_tables):
    docs = queries.read_table(spark, sample_tables, "documents").drop("n_chars")
    usage = queries.mix_usage(spark, sample_tables).join(docs, "doc_id")
    assert_fills_targets(
        usage.select("doc_id", "source", "size", "source_size", "target", "taken"),
        collect_rows(docs),
    )


def test_edge_case_mix_is_complete_shuffled_and_independent_of_partitioning(frame):
    rows = make_edge_case_documents() + make_documents([" "], 900, source="blank")
    for i, source in enumerate(["Z", "a", "￿", "😀"]):
        rows += make_documents(
            (prose(seed, 200) for seed in range(60)), 100 * i, source=source
        )
    docs = with_conflicting_columns(frame(rows, DOCUMENTS_SCHEMA))
    settings = MixSettings(min_shards=3, blocks_per_shard=200)
    weights = cyclic_weights(docs, [5, 2, 1])
    mixture = mix_sources(docs, weights, settings)
    usage = mixture.usage().select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )
    assert_fills_targets(usage, rows)
    assert_preserves_columns(mixture.documents(), replaced=["shard"])

    columns = ["shard", "position", "source", "text", "epoch"]
    mixed_rows = collect_rows(mixture.documents().select(columns))
    sources_by_shard = defaultdict(list)
    for shard, position, source, *_ in sorted(mixed_rows):
        assert position == len(sources_by_shard[shard])
        sources_by_shard[shard].append(source)
    assert sum(len(split_words(row[3])) for row in mixed_rows) == sum(
        row[-1] for row in collect_rows(usage)
    )
    assert len(sources_by_shard) == 3 and all(
        len(set(sources[:30])) >= 3 for sources in sources_by_shard.values()
    )
    assert_rows_equal(
        mix_sources(docs.repartition(5), weights, settings).documents().select(columns),
        mixed_rows,
    )


def test_excludes_sources_without_weight_and_handles_empty_input(frame):
    docs = frame(
        [
            (1, "a b", "en", "wanted"),
            (2, "c d", "en", "zero"),
            (3, "e f", "en", "unlisted"),
        ],
        DOCUMENTS_SCHEMA,
    )
    weights = frame(
        [("wanted", 1.0), ("zero", 0.0), ("absent", 9.0)],
        "source string, weight double",
    )
    usage = mix_sources(docs, weights).usage()
    assert_rows_equal(
        usage.select("doc_id", "target", "taken"),
        [(1, 4.0, 4), (2, 0.0, 0), (3, 0.0, 0)],
    )
    assert_rows_equal(mix_sources(frame([], DOCUMENTS_SCHEMA), weights).usage(), [])


def test_splitting_tree_preserves_marginals_and_matches_global_shuffle_variance(frame):
    quotas = {"a": 30_000, "b": 9_000, "c": 1_003, "d": 1}
    num_shards = 1_000
    counts = np.zeros((len(quotas), num_shards), int)
    for source, shard, blocks in collect_rows(
        split_quotas(frame(list(quotas.items()), QUOTAS_SCHEMA), num_shards, seed=1)
    ):
        counts[list(quotas).index(source), shard] += blocks
    assert counts.sum(axis=1).tolist() == list(quotas.values())
    assert set(counts.sum(axis=0)) == {40, 41}
    proportions = counts.sum(axis=1) / counts.sum()
    assert counts.var(axis=1) == pytest.approx(
        40 * proportions * (1 - proportions), rel=0.15
    )
