"""Test quality counts against a Python reference, and per-group thresholds. The low-quality texts are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.quality import judge_quality, keep_good_documents, sketches
from shelfrank.llm.quality.signals import COUNT_COLUMNS, compute_text_counts
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    assert_preserves_columns,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_rows


def compute_reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_counts_match_python_reference(frame):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "<#>\t"], k=rng.randrange(90)))
        for _ in range(200)
    ]
    texts += ["w " * count for count in (7, 8, 9)] + [prose(1, 19), prose(1, 20)]
    texts += [
        f"{prose(2, 15)} {prose(3, filler_length)} {prose(2, 15)}"
        for filler_length in (69, 70)
    ]
    rows = make_documents(texts) + make_edge_case_documents()
    quality_df = judge_quality(with_conflicting_columns(frame(rows, DOCUMENTS_SCHEMA)))
    assert_rows_equal(
        quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        [(row[0], *compute_reference_quality_metrics(row[1])) for row in rows],
    )
    assert_rows_equal(quality_df.where("kept IS NULL OR (kept AND base_failed)"), [])
    assert_preserves_columns(quality_df, replaced=["kept"])


def test_detects_outliers_per_group(frame):
    def make_table_text(seed):
        return prose(seed).replace(" ", " | ")

    def make_long_word_text(seed):
        return " ".join(3 * word for word in split_words(prose(seed, lang="de")))

    inliers = [
        *make_documents(map(prose, range(120)), 0, source="news"),
        *make_documents(map(make_table_text, range(50)), 200, source=None),
        *make_documents(map(prose, range(120, 200)), 300, source="blogs"),
        *make_documents(
            map(make_long_word_text, range(20)), 400, lang="de", source="news"
        ),
    ]
    outliers = {
        "symbols": (500, make_table_text(0), "en", "news"),
        "word_length": (501, make_long_word_text(0), "en", "news"),
        "capitals": (502, prose(0).upper(), "en", "too small to judge by itself"),
        "echoed_words": (
            503,
            " ".join(f"{word} {word}" for word in split_words(prose(0))),
            "en",
            "news",
        ),
    }
    quality_df = judge_quality(frame([*inliers, *outliers.values()], DOCUMENTS_SCHEMA))
    failed_rules_by_doc = dict(
        collect_rows(quality_df.where("NOT kept").select("doc_id", "failed_rules"))
    )
    assert len(failed_rules_by_doc) == len(outliers)
    assert all(
        rule in failed_rules_by_doc[doc_id] for rule, (doc_id, *_) in outliers.items()
    )


def test_outlier_thresholds_adapt_to_group_distribution(frame):
    def make_text_with_duplicate_lines(seed, repeats):
        return "\n".join(
            prose(20 * seed + line, 12) + "\nla di da" * (line <= repeats)
            for line in range(8)
        )

    prose_rows = make_documents(
        (make_text_with_duplicate_lines(seed, 0) for seed in range(600)), 0, "en"
    )
    lyrics_rows = make_documents(
        (
            make_text_with_duplicate_lines(seed, 3 * (seed % 10 == 0))
            for seed in range(600)
        ),
        1_000,
        "nl",
    )
    candidate_texts = [
        make_text_with_duplicate_lines(700, 6),
        f"{prose(1, 10)} {prose(2, 60)} {prose(1, 10)}",
        f"{prose(3, 20)} a&b",
    ]
    rows = (
        prose_rows
        + lyrics_rows
        + make_documents(candidate_texts, 2_000, "en")
        + make_documents(candidate_texts[:1], 3_000, "nl")
    )
    failed_rules_by_doc = dict(
        collect_rows(
            judge_quality(frame(rows, DOCUMENTS_SCHEMA))
            .where("NOT kept")
            .select("doc_id", "failed_rules")
        )
    )
    assert set(failed_rules_by_doc) == {2_000, 2_001}
    assert (
        "duplicate_lines" in failed_rules_by_doc[2_000]
        and "repeated_passages" in failed_rules_by_doc[2_001]
    )


def test_merged_sketches_estimate_quantiles_within_error_bound(frame):
    values = np.random.default_rng(1).lognormal(size=3_000)
    df = frame(
        [(1, i % 7, value) for i, value in enumerate(values)],
        "whole int, part int, value double",
    )
    merged_df = sketches.merge(
        sketches.build_sketches(df, ["whole", "part"], F.col("value")), ["whole"]
    )
    assert_rows_equal(
        merged_df, collect_rows(sketches.build_sketches(df, ["whole"], F.col("value")))
    )
    _, count, *estimates = sketches.estimate_quantiles(
        merged_df, ["whole"], low=0.01, middle=0.5, high=0.99
    ).first()
    exact_quantiles = np.quantile(values, [0.01, 0.5, 0.99], method="inverted_cdf")
    assert count == 3_000 and estimates == pytest.approx(
        exact_quantiles, rel=sketches.RELATIVE_ERROR
    )


def test_job_matches_labels_and_uses_no_python_udfs(spark, sample_tables):
    quality_df = queries.quality_verdicts(spark, sample_tables)
    labels = queries.read_table(spark, sample_tables, "labels")
    confusion_matrix = Counter(
        collect_rows(
            quality_df.join(labels, "doc_id")
            .where("NOT base_failed")
            .select("quality", "kept")
        )
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
    for df in (
        quality_df,
        compute_text_counts(queries.read_table(spark, sample_tables, "documents")),
    ):
        assert not any(map(get_executed_plan(df).count, ("Python", "Arrow", "Pandas")))


def test_filter_preserves_valid_rows_and_handles_empty_input(frame):
    filtered_df = keep_good_documents(
        with_conflicting_columns(frame(make_edge_case_documents(), DOCUMENTS_SCHEMA))
    )
    expected = [
        row for row in make_edge_case_documents() if len(split_words(row[1])) >= 20
    ]
    assert_rows_equal(filtered_df.select("doc_id", "text", "lang", "source"), expected)
    assert_preserves_columns(filtered_df)
    assert_rows_equal(judge_quality(frame([], DOCUMENTS_SCHEMA)), [])
