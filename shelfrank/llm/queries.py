"""Predefined jobs that run each operator with standard settings on a directory of ``<name>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) and ``benchmark`` (item_id,
text). Every job reads its whole table and returns one row per input row.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import (
    decontamination,
    extraction,
    language,
    licenses,
    mixing,
    quality,
    scoring,
    simhash,
    tokens,
    warc,
)
from shelfrank.llm.columns import in_fold
from shelfrank.sources.scratch import new_scratch_path
from shelfrank.sources.storage import join_path

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHT_CYCLE = (5, 2, 1)

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``benchmark`` items as questions and answers."""
    return decontamination.as_questions_and_answers(
        read_table(spark, tables_dir, "benchmark")
    )


def token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window.

    The model is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts_df = tokens.count_tokens(
        read_table(spark, tables_dir, "documents"), model_path
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def archived_pages(
    spark: SparkSession, tables_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata."""
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), archive_dir)
    return warc.read_pages(spark, archive_dir, with_payload=False).drop("url")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality rules for its language and source."""
    return quality.judge_quality(
        read_table(spark, tables_dir, "documents"), keep=["doc_id"]
    )


def mix_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's sampled word count and target shards in a data mix 1.5 times the corpus size."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), keep=["doc_id"]
    ).usage()


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold(2, folds=4)
    model = language.train_language_model(
        docs.filter(~held_out), language.LanguageSettings(learn_norms=False)
    )
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group, linking at a Hamming distance of at most four."""
    return simhash.group_near_duplicates(
        read_table(spark, tables_dir, "documents"), keep=["doc_id"]
    )


def license_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the licenses that each document names or quotes, with coverage and match positions."""
    scanned_df = licenses.scan_licenses(read_table(spark, tables_dir, "documents"))
    return scanned_df.select("doc_id", "license", "coverage", "matches")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, reporting the matched items and their positions."""
    docs = read_table(spark, tables_dir, "documents")
    return decontamination.find_leaks(
        docs, read_benchmark_items(spark, tables_dir), keep=["doc_id"]
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with language models. A seventh of the documents are ``held_out`` from training."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", in_fold(2, folds=7).alias("held_out")
    )
    return scoring.score_texts(docs, ~F.col("held_out"), keep=["doc_id", "held_out"])


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extraction.extract_main_text(
        read_table(spark, tables_dir, "pages"), keep=["page_id", "url"]
    )
