"""Score texts with a byte-level context-tree model and a word unigram baseline."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import pack_row, unpack_row
from shelfrank.llm.scoring.context_tree import (
    MAX_DEPTH,
    compute_ngram_log_probabilities,
)
from shelfrank.llm.scoring.units import (
    UnitModel,
    byte_tokenizer,
    count_units,
    word_tokenizer,
)
from shelfrank.sources.scratch import materialize


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for ``score_texts``.

    ``depth`` is the context length in bytes. ``frequent_grams`` and ``frequent_words`` limit the size of the lookup
    tables shipped with each task and do not affect results.
    """

    depth: int = 4
    frequent_grams: int = 1 << 20
    frequent_words: int = 1 << 18

    def __post_init__(self) -> None:
        if not 0 <= self.depth <= MAX_DEPTH:
            raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}")


def score_texts(
    docs: DataFrame,
    is_training: Column,
    settings: ScoringSettings = ScoringSettings(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Score every ``text``, after ASCII lowercasing, with models trained on the rows where ``is_training`` is true.

    ``score`` is the log10 probability of the text's bytes and end-of-text marker under context-tree weighting, and
    ``bits_per_byte`` is the average code length, counting the marker as a byte. ``base_score`` is the log10
    probability of its ``n_tokens`` tokens (the words and the marker) under a unigram baseline with add-one smoothing.
    ``n_known`` of those tokens occur in the training data, which has ``train_tokens`` tokens in total.

    A null or empty text is scored as just the marker. Duplicate rows each count in training and get the same score.
    Without training rows every bit has probability 0.5. Output columns overwrite input columns of the same name;
    empty input gives empty output.
    """
    is_training, ngram_tokenizer, unigram_tokenizer = (
        is_training.eqNullSafe(True),
        byte_tokenizer(settings.depth),
        word_tokenizer(),
    )
    ngram_counts, word_counts = (
        materialize(count_units(docs, tokenizer, is_training))
        for tokenizer in (ngram_tokenizer, unigram_tokenizer)
    )
    ngram_model = UnitModel(
        ngram_tokenizer,
        materialize(compute_ngram_log_probabilities(ngram_counts, settings.depth)),
    )
    word_model = UnitModel(
        unigram_tokenizer, word_counts.withColumn("value", F.log10(F.col("count") + 1))
    )
    n_train_tokens, vocab_size = word_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
    ).first()

    partial_scores_df = materialize(
        docs.select(
            pack_row(keep),
            F.monotonically_increasing_id().alias("row_id"),
            ngram_model.sum_frequent(settings.frequent_grams).alias("grams"),
            word_model.sum_frequent(settings.frequent_words).alias("words"),
        )
    )
    return unpack_row(
        word_model.add_rare(
            ngram_model.add_rare(partial_scores_df, partial_scores_df, "grams"),
            partial_scores_df,
            "words",
        ),
        F.col("words.length").alias("n_tokens"),
        F.col("words.known").alias("n_known"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("words.total")
            - F.col("words.length") * log10(n_train_tokens + vocab_size + 1)
        ).alias("base_score"),
        F.col("grams.total").alias("score"),
        (-F.col("grams.total") / log10(2) / F.col("grams.length")).alias(
            "bits_per_byte"
        ),
    )
