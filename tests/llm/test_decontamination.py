"""Test retrieval against brute-force scoring, and detection of injected leaks. The benchmark items are synthetic."""

from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import queries
from shelfrank.llm.batches import Ragged, sizes_to_offsets
from shelfrank.llm.decontamination import (
    LeakSettings,
    as_questions_and_answers,
    drop_contaminated,
    find_leaks,
)
from shelfrank.llm.decontamination.items import shard_items, build_bm25_postings
from shelfrank.llm.decontamination.leaks import _Shard
from shelfrank.llm.decontamination.wand import BlockMaxIndex
from shelfrank.llm.terms import tokenize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    assert_preserves_columns,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

BENCHMARK_SCHEMA = "item_id bigint, question string, answer string"
BENCHMARK_ITEMS = [
    (item_id, prose(1_000 + item_id, 20 + 9 * item_id), prose(2_000 + item_id, 8))
    for item_id in range(12)
]


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.7])
def test_wand_retrieves_exactly_the_items_that_reach_the_threshold(
    monkeypatch, threshold
):
    monkeypatch.setattr("shelfrank.llm.decontamination.wand._CURSORS_AT_ONCE", 2_000)
    rng = np.random.default_rng(1)
    impacts = rng.random((60, 45)) * (
        rng.random((60, 45)) < np.linspace(0.8, 0.15, 60)[:, None]
    )
    impacts /= impacts.sum(axis=0)
    index = BlockMaxIndex.build(*np.nonzero(impacts), impacts[impacts > 0])
    query_mask = rng.random((300, 60)) < rng.random((300, 1)) - 0.1
    query_terms = Ragged(
        index.terms.get_indexer(np.nonzero(query_mask)[1]),
        sizes_to_offsets(query_mask.sum(axis=1)),
    )
    actual = np.zeros((300, 45))
    scores = query_mask @ impacts
    for query_ids, item_ids, hit_scores in index.search(query_terms, threshold):
        np.add.at(actual, (query_ids, item_ids), hit_scores)
    assert actual.any() and actual == pytest.approx(
        np.where(scores >= threshold, scores, 0)
    )


def test_impacts_are_normalized_bm25_weights(frame):
    texts = ["a a a b c", "a b d d e f g h", "a x y z z"]
    items = shard_items(
        frame(
            [(item_id, text, None) for item_id, text in enumerate(texts)],
            BENCHMARK_SCHEMA,
        ),
        1,
        7,
    )
    doc_freq = Counter(term for text in texts for term in set(text.split()))
    expected = []
    for item_id, terms in enumerate(map(str.split, texts)):
        weights = [
            log(1 + (3.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            * 2.2
            * tf
            / (tf + 1.2 * (0.25 + len(terms) / 8))
            for term, tf in Counter(terms).items()
        ]
        expected += [(item_id, weight / sum(weights)) for weight in weights]
    assert_rows_equal(
        build_bm25_postings(items).join(items, "item").select("item_id", "impact"),
        expected,
    )


@pytest.mark.parametrize(
    "shard_terms", [1_000_000, 400], ids=["one_shard", "three_shards"]
)
def test_finds_leak_and_span_at_every_offset(frame, shard_terms):
    cases = [(prose(n, n), BENCHMARK_ITEMS[n % 12]) for n in [*range(1, 260), 40_000]]
    texts = [
        f"{prefix} {question} {answer} {prose(7, n % 3 * 50)}"
        for n, (prefix, (_, question, answer)) in enumerate(cases)
    ]
    leaks_df = find_leaks(
        frame(make_documents(texts), DOCUMENTS_SCHEMA),
        frame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        LeakSettings(shard_terms=shard_terms),
    )
    expected = [
        (
            doc_id,
            item_id,
            1.0,
            1.0,
            1.0,
            len(prefix) + 1,
            len(prefix) + len(question) + len(answer) + 1,
        )
        for doc_id, (prefix, (item_id, question, answer)) in enumerate(cases)
    ]
    assert_rows_equal(leaks_df.selectExpr("doc_id", "inline(leaks)"), expected)


def test_drops_obfuscated_and_partial_leaks_and_keeps_clean_documents(frame):
    _, question, answer = BENCHMARK_ITEMS[3]
    words = question.split()
    contaminated_texts = [
        f"{question} {answer}".upper().replace(" ", "**\n"),
        question,
        " ".join(
            ["other" if i % 12 == 11 else word for i, word in enumerate(words)]
            + [answer]
        ),
        "问题是中国的首都在哪里呢答案是北京",
    ]
    clean_rows = (
        make_documents(
            [" ".join(sorted(words)) + answer, answer, " ".join(words[:8]), "one"], 10
        )
        + make_edge_case_documents()
    )
    edge_case_items = [
        BENCHMARK_ITEMS[3],
        (None, "中国的首都在哪里呢", "答案是北京"),
        (50, None, None),
        (51, "one", ""),
    ]
    docs = with_conflicting_columns(
        frame(make_documents(contaminated_texts) + clean_rows, DOCUMENTS_SCHEMA)
    )
    items = frame(BENCHMARK_ITEMS + edge_case_items, BENCHMARK_SCHEMA)

    leaks_df = find_leaks(docs, items)
    overlaps = leaks_df.selectExpr("doc_id", "inline(leaks)").select(
        "doc_id", "item_id", "question_overlap", "answer_overlap"
    )
    assert_rows_equal(
        overlaps,
        [(0, 3, 1.0, 1.0), (1, 3, 1.0, 0.0), (2, 3, 44 / 47, 1.0), (3, None, 1.0, 1.0)],
    )
    assert_preserves_columns(leaks_df, replaced=["leaks"])
    filtered_df = drop_contaminated(docs, items)
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "lang", "source"), clean_rows
    )
    assert_preserves_columns(filtered_df)


def test_detects_question_without_its_much_longer_answer(frame):
    question = prose(1, 15)
    docs = frame(
        make_documents([f"{prose(2)} {question} {prose(3)}"]), DOCUMENTS_SCHEMA
    )
    leaks_df = find_leaks(
        docs, frame([*BENCHMARK_ITEMS, (99, question, prose(4, 40))], BENCHMARK_SCHEMA)
    ).selectExpr("inline(leaks)")
    assert_rows_equal(
        leaks_df.select("item_id", "question_overlap", "answer_overlap"),
        [(99, 1.0, 0.0)],
    )


@pytest.mark.parametrize(
    "settings",
    [LeakSettings(), LeakSettings(run_terms=3, min_matched_terms=4, min_overlap=0.3)],
)
def test_retrieval_matches_brute_force_verification(frame, settings):
    lengths = [(15, 40), (10, 120), (40, 2), (21, 7), (0, 30), (30, 0), (4, 3), (6, 50)]
    item_rows = [
        (n, prose(3_000 + n, question_len), prose(4_000 + n, answer_len))
        for n, (question_len, answer_len) in enumerate(lengths)
    ]
    item_rows.append((len(item_rows), "so it is " * 5 + prose(1, 15), prose(2, 20)))
    texts = []
    for _, question, answer in item_rows:
        words = f"{question} {answer}".split()
        for size in range(4, len(words) + 1):
            excerpts = (
                words[:size],
                words[-size:],
                words[: size // 2] + ["other"] + words[size // 2 + 1 : size],
            )
            texts += [
                f"{prose(size, size)} {' '.join(excerpt)} {prose(500 + size, 30)}"
                for excerpt in excerpts
            ]
    items = shard_items(
        frame(item_rows, BENCHMARK_SCHEMA), settings.run_terms, settings.shard_terms
    )
    shard = _Shard.build(
        items.toArrow(), build_bm25_postings(items).toArrow(), settings
    )
    terms = tokenize(pa.array(texts))
    item_id_by_key = dict(collect_rows(items.select("item", "item_id")))
    expected = {
        (int(doc_id), item_id_by_key[key])
        for doc_id, start, end in zip(*shard._passages(terms.hashes))
        for item_index, key in enumerate(shard.keys)
        if shard._verify(terms, slice(start, end), item_index)
    }
    leaks_df = find_leaks(
        frame(make_documents(texts), DOCUMENTS_SCHEMA),
        frame(item_rows, BENCHMARK_SCHEMA),
        settings,
    )
    actual = collect_rows(leaks_df.selectExpr("doc_id", "explode(leaks.item_id)"))
    assert len(actual) == len(expected) > 0 and set(actual) == expected


def test_scans_documents_once_with_multiple_shards(spark, frame, monkeypatch):
    monkeypatch.setattr("shelfrank.llm.decontamination.blocks.BLOCK_BYTES", 2_000)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = (
        make_documents(question for _, question, _ in BENCHMARK_ITEMS)
        + make_edge_case_documents()
    )
    docs = frame(rows, DOCUMENTS_SCHEMA).mapInArrow(count_rows, DOCUMENTS_SCHEMA)
    filtered_df = drop_contaminated(
        docs, frame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA), LeakSettings(shard_terms=200)
    )
    assert rows_read.value == len(rows)
    assert_rows_equal(filtered_df, make_edge_case_documents())


def test_handles_empty_benchmark_null_text_and_empty_corpus(frame):
    for doc_rows, item_rows in (
        (make_documents([BENCHMARK_ITEMS[0][1]]), []),
        (make_documents([None]), BENCHMARK_ITEMS),
        ([], BENCHMARK_ITEMS),
    ):
        leaks_df = find_leaks(
            frame(doc_rows, DOCUMENTS_SCHEMA), frame(item_rows, BENCHMARK_SCHEMA)
        )
        assert_rows_equal(
            leaks_df.select("contaminated", "leaks"), [(False, [])] * len(doc_rows)
        )


def test_job_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_tables
):
    docs, items = (
        collect_rows(queries.read_table(spark, sample_tables, name))
        for name in ("documents", "benchmark")
    )
    expected = [
        (row[0], any(item.lower() in row[1].lower() for _, item in items))
        for row in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        queries.benchmark_leaks(spark, sample_tables).select("doc_id", "contaminated"),
        expected,
    )


def test_splits_plain_items_at_last_question_mark_or_after_three_quarters(frame):
    items = frame(
        [(1, "Why? Or how? Thus."), (2, "a b c d e f g h"), (3, None)],
        "item_id bigint, text string",
    )
    assert_rows_equal(
        as_questions_and_answers(items),
        [(1, "Why? Or how?", " Thus."), (2, "a b c d e f", "g h"), (3, "", "")],
    )
