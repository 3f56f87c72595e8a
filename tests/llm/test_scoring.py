"""Tests for text scoring against an exact context-tree weighting (CTW) reference and a unigram baseline."""

from collections import Counter, defaultdict
from fractions import Fraction
from math import log10, prod
from random import Random
from statistics import mean
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.scoring import ScoringSettings, score_texts, scores
from shelfrank.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    ascii_lower,
    assert_preserves_columns,
    make_edge_case_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_rows

BASELINE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def extract_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes, bit) for each bit of the text and its end marker."""
    data = b"\xfe" * depth + ascii_lower(text).encode() + b"\xff"
    for position in range(depth, len(data)):
        bits = f"{data[position]:08b}"
        yield from (
            (bits[:bit_index], data[position - depth : position], bits[bit_index])
            for bit_index in range(8)
        )


def weighted_probability(events):
    """Return the CTW probability of (context, bit) events: the mean of the KT estimate and the child nodes' product."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[-1]].append((context[:-1], bit))
    return (
        (kt_estimate + prod(map(weighted_probability, children.values()))) / 2
        if children
        else kt_estimate
    )


def compute_reference_score(text, training_texts, depth):
    trees = defaultdict(list)
    for prefix, *event in (
        entry
        for train_text in training_texts
        for entry in extract_bit_contexts(train_text, depth)
    ):
        trees[prefix].append(event)
    return sum(
        log10(
            weighted_probability([*trees[prefix], event])
            / weighted_probability(trees[prefix])
        )
        for prefix, *event in extract_bit_contexts(text, depth)
    )


def compute_reference_baseline(rows, is_training):
    tokenized_docs = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


@pytest.mark.parametrize(
    "settings",
    [ScoringSettings(), ScoringSettings(2, 20, 3), ScoringSettings(0, 0, 0)],
    ids=["usual", "mixed", "joined"],
)
def test_scores_match_reference_across_join_settings(frame, settings):
    rng = Random(1)
    training_texts = [
        " ".join(rng.choices(["ab", "Abba", "bé", "a"], k=6)) for _ in range(5)
    ]
    rows = make_documents([*training_texts, "abba ab", "never seen ü", "", None])
    scored = score_texts(
        frame(rows, DOCUMENTS_SCHEMA).repartition(3), F.col("doc_id") < 5, settings
    ).toArrow()
    expected = [
        (doc_id, compute_reference_score(text, training_texts, settings.depth))
        for doc_id, text, *_ in rows
    ]
    assert_rows_equal(scored.select(["doc_id", "score"]), expected)
    assert_rows_equal(
        scored.select(BASELINE_COLUMNS),
        compute_reference_baseline(rows, lambda doc_id: doc_id < 5),
    )


def test_scores_all_edge_case_rows_when_counts_are_flushed_early(frame, monkeypatch):
    monkeypatch.setattr("shelfrank.llm.scoring.units._MAX_PENDING_COUNTS", 50)
    monkeypatch.setattr("shelfrank.llm.batches.RUN_ROWS", 1)
    rows = make_edge_case_documents()
    scored = score_texts(
        with_conflicting_columns(frame(rows, DOCUMENTS_SCHEMA)),
        F.col("doc_id") % 2 != 0,
        ScoringSettings(1),
    )
    assert_rows_equal(
        scored.select(BASELINE_COLUMNS),
        compute_reference_baseline(rows, lambda doc_id: doc_id and doc_id % 2),
    )
    assert_rows_equal(
        scored.filter("(score < 0 AND bits_per_byte > 0) IS NOT TRUE"), []
    )
    assert_preserves_columns(scored, replaced=["score", "n_tokens"])


def test_untrained_model_scores_eight_bits_per_byte_and_handles_empty_input(frame):
    for rows in (make_documents(["any text"]), []):
        scored = score_texts(
            frame(rows, DOCUMENTS_SCHEMA), F.lit(False), ScoringSettings(depth=1)
        )
        assert_rows_equal(
            scored.select("bits_per_byte", "base_score", "train_tokens"),
            [(8.0, 0.0, 0)] * len(rows),
        )


def test_does_not_broadcast_tables_that_scale_with_corpus(frame, monkeypatch):
    plans = []
    monkeypatch.setattr(
        scores,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    scored = score_texts(
        frame(make_documents(["ab abba", "ba"]), DOCUMENTS_SCHEMA),
        F.lit(True),
        ScoringSettings(2, 3, 1),
    )
    assert not [
        plan
        for plan in [*plans, get_executed_plan(scored)]
        if "BroadcastExchange" in plan
    ]


def test_scoring_job_compresses_held_out_documents(spark, sample_tables):
    def is_training(doc_id):
        return crc32(str(doc_id).encode()) % 7 != 2

    rows = collect_rows(queries.read_table(spark, sample_tables, "documents"))
    scored = queries.language_model_scores(spark, sample_tables).toArrow()
    assert_rows_equal(
        scored.select(BASELINE_COLUMNS), compute_reference_baseline(rows, is_training)
    )
    assert_rows_equal(
        scored.select(["doc_id", "held_out"]),
        [(row[0], not is_training(row[0])) for row in rows],
    )
    assert (
        mean(
            bits
            for held_out, bits in collect_rows(
                scored.select(["held_out", "bits_per_byte"])
            )
            if held_out
        )
        < 3
    )
