"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes the session, the previous stage's output, and the input table directory. The first four only filter
rows. Each result is materialized before the next stage reads it, so losing an executor recomputes at most one step's
tasks. Every stage handles nulls, duplicate rows and extra columns as documented by its operator, and returns an
empty DataFrame for empty input.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm import decontamination, language, mixing, quality, simhash
from shelfrank.llm.building import build_training_set
from shelfrank.llm.queries import SOURCE_WEIGHT_CYCLE, read_benchmark_items, read_table
from shelfrank.session import build_session
from shelfrank.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, or are outliers for their language and source."""
    return quality.keep_good_documents(docs)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts that clearly match no known language.

    A document's own label is ignored when filtering. If there are no labels, only texts without letters are dropped.
    """
    model = language.train_language_model(docs)
    return (
        language.keep_identified_documents(docs, model)
        if model.languages
        else docs.filter(language.has_letter())
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix: one row per document occurrence, with its ``epoch``, ``shard`` and ``position``."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    ).documents()


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build the training mix shards, reusing stages completed by a previous run."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables-dir",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--root-dir",
        required=True,
        help="the folder for the result of every stage and the shards",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    training_set = build_training_set(spark, STAGES, args.tables_dir, args.root_dir)
    training_set.funnel().orderBy("input", ascending=False).show()
    print(f"shards: {training_set.shard_dir}")


if __name__ == "__main__":
    main()
