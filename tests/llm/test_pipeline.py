"""Pipeline integration tests: each stage removes exactly the synthetic bad records injected for it."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfrank.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    assert_preserves_columns,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_arrow_table, assert_rows_equal

BENCHMARK_TEXT = prose(5_000, 40)
CLEAN_DOCUMENTS = [
    *make_documents(map(prose, range(100, 160))),
    *make_documents((prose(seed, lang="fr") for seed in range(40)), 100, "fr", "books"),
    *{row for row in make_edge_case_documents() if len(split_words(row[1])) >= 20},
]
REJECTED_DOCUMENTS_BY_STAGE = {
    "quality_rules": make_documents(
        [None, "too short", prose(7).replace(" ", "$$$ ")], 200
    ),
    "language_id": make_documents(
        [" ".join(map(str, range(1_000, 1_050)))], 300, lang="numbers"
    ),
    "simhash_near_dedup": [
        CLEAN_DOCUMENTS[1],
        *make_documents([CLEAN_DOCUMENTS[0][1], prose(0, 20_000) + " more"], 2**41),
    ],
    "benchmark_decontamination": make_documents(
        [f"{prose(8)} {BENCHMARK_TEXT} {prose(9)}"], 500
    ),
}


def write_tables(output_dir, rows):
    pq.write_table(
        to_arrow_table(rows, DOCUMENTS_SCHEMA), output_dir / "documents.parquet"
    )
    pq.write_table(
        to_arrow_table([(1, BENCHMARK_TEXT)], "item_id bigint, text string"),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


@pytest.fixture
def tables_dir(spark, tmp_path):
    return write_tables(
        tmp_path, sum(REJECTED_DOCUMENTS_BY_STAGE.values(), CLEAN_DOCUMENTS)
    )


def test_each_stage_removes_exactly_its_injected_documents(spark, tables_dir):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{tables_dir}/documents.parquet")
    )
    remaining_rejects = dict(REJECTED_DOCUMENTS_BY_STAGE)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, tables_dir))
        del remaining_rejects[name]
        assert filtered_df.dtypes == docs.dtypes
        assert_rows_equal(
            filtered_df.select("doc_id", "text", "lang", "source"),
            sum(remaining_rejects.values(), CLEAN_DOCUMENTS),
        )
        docs = filtered_df
    assert_preserves_columns(docs)


def test_unlabelled_documents_pass_the_language_stage(spark, frame):
    docs = frame(make_documents([prose(1), "123", None], lang=None), DOCUMENTS_SCHEMA)
    assert_rows_equal(
        corpus_pipeline.identify_language(spark, docs, "").select("doc_id"), [(0,)]
    )


def test_empty_input_returns_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_tables(tmp_path, []))
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "epoch",
        "shard",
        "position",
    ]
    assert_rows_equal(mixed_df, [])
