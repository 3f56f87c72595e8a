"""Prepare benchmark items and compute their BM25 term weights (Robertson and Zaragoza, 2009)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.batches import map_texts
from shelfrank.llm.columns import text_or_empty, split_words
from shelfrank.llm.terms import tokenize
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.numbering import with_running_offset
from shelfrank.sources.scratch import materialize

# Standard BM25 parameters: k1 controls term frequency saturation, b controls length normalization.
BM25_K1 = 1.2
B = 0.75


def as_questions_and_answers(items_df: DataFrame) -> DataFrame:
    """Split items that have only a ``text`` into ``question`` and ``answer`` columns.

    The answer is the text after the last question mark. Items without one are treated as completion tasks, with
    the last quarter of their words as the answer.
    """
    words_df = items_df.select(
        "item_id",
        text_or_empty().alias("text"),
        split_words(text_or_empty()).alias("words"),
    )
    has_question = F.col("text").contains("?")
    suffix = F.substring_index("text", "?", -1)
    num_prompt_words = F.ceil(F.size("words") * 0.75).cast("int")
    prompt = F.slice("words", 1, num_prompt_words)
    completion = F.slice("words", num_prompt_words + 1, F.size("words"))
    question = F.when(
        has_question, F.left("text", F.length("text") - F.length(suffix))
    ).otherwise(F.array_join(prompt, " "))
    answer = F.when(has_question, suffix).otherwise(F.array_join(completion, " "))
    return words_df.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _terms(column: str) -> Column:
    return map_texts(
        lambda texts: tokenize(texts).hashes.to_arrow(), column, "array<long>"
    ).alias(column)


def shard_items(items_df: DataFrame, min_terms: int, terms_per_shard: int) -> DataFrame:
    """Deduplicate and tokenize items, adding ``terms``, ``question_terms``, a unique ``item`` key and an index ``shard``."""
    tokenized_df = (
        items_df.select("item_id", "question", "answer")
        .distinct()
        .select("item_id", *map(_terms, ["question", "answer"]))
    )
    terms_df = tokenized_df.select(
        "item_id",
        F.concat("question", "answer").alias("terms"),
        F.size("question").alias("question_terms"),
    )
    filtered_df = materialize(terms_df.withColumn("length", F.size("terms"))).filter(
        F.col("length") >= min_terms
    )
    offsets_df = with_running_offset(
        filtered_df,
        ["item_id", F.xxhash64("terms"), "question_terms"],
        "length",
        "item",
    )
    return materialize(
        offsets_df.withColumn("shard", F.floor(F.col("item") / terms_per_shard))
    )


def build_bm25_postings(items_df: DataFrame) -> DataFrame:
    """Build postings (``shard``, ``item``, ``term``, ``impact``) using item statistics across all shards.

    An impact is the term's BM25 weight normalized by the item's score against itself. The impacts of the terms
    in a passage therefore sum to between 0 and 1, so a single threshold works for items of any length.
    """
    num_items, mean_length = items_df.agg(F.count("*"), F.avg("length")).first()
    occurrences_df = items_df.select(
        "shard", "item", "length", F.explode("terms").alias("term")
    )
    postings_df = occurrences_df.groupBy(occurrences_df.columns).agg(
        F.count("*").alias("repeats")
    )
    doc_freq = F.count("*")
    idf_df = postings_df.groupBy("term").agg(
        F.log1p((num_items - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    length_norm = BM25_K1 * (1 - B + B * F.col("length") / (mean_length or 1))
    weight = (
        F.col("rarity")
        * F.col("repeats")
        * (BM25_K1 + 1)
        / (F.col("repeats") + length_norm)
    )
    impact = weight / F.sum(weight).over(Window.partitionBy("item"))
    return join_lookup(postings_df, idf_df, "term").select(
        "shard", "item", "term", impact.alias("impact")
    )
