"""Document quality filtering by outlier detection within each language and source.

A fixed cutoff tuned for English news rejects German compounds and source code. Instead, each signal gets thresholds
(Tukey-style fences) a multiple of the spread beyond its group's quartiles. Unlike a percentile cutoff, these reject
nothing in a group without outliers, and they remain robust when up to a quarter of a group has the same defect.

Several signals are 0 for most texts, so their interquartile range is uninformative. The spread is therefore at least
the tail length: how far the inliers of the group, or of its whole language, extend beyond their quartiles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import null_safe_key, pack_row, text_or_empty, unpack_row
from shelfrank.llm.quality import sketches
from shelfrank.llm.quality.signals import (
    COUNT_COLUMNS,
    compute_text_counts,
    signal_columns,
)
from shelfrank.llm.removal import anti_join
from shelfrank.operators.joins import join_lookup
from shelfrank.sources.scratch import materialize

_GROUP_KEYS = ["lang", "source"]


@dataclass(frozen=True)
class Rule:
    """Rejects unusually high values of a signal, and unusually low ones if it is ``two_sided``.

    ``max_tail`` stops low-quality texts from widening the thresholds: it caps the tail length, and texts that would
    be outliers even at that cap are excluded from the tail estimate.
    """

    signal: str
    max_tail: float
    two_sided: bool = False


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the base rules and for deriving thresholds from a group's quartiles.

    A tail ends at the quantile with only ``tail_share`` of the inliers beyond it. A threshold is at least
    ``min_margin`` from its quartile, so that two symbols or an acronym in a short text do not make it an outlier.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    fence_spreads: float = 3.0
    min_group_documents: int = 50
    rules: tuple[Rule, ...] = (
        Rule("word_length", 0.6, two_sided=True),
        Rule("symbols", 0.04),
        Rule("non_letters", 0.1),
        Rule("capitals", 0.08),
        Rule("duplicate_lines", 0.15),
        Rule("repeated_passages", 0.1),
        Rule("echoed_words", 0.07),
    )
    tail_share: float = 0.005
    min_margin: float = 0.12


def _compute_quantile_stats(
    sketch_df: DataFrame, keys: Sequence[str], settings: QualitySettings
) -> DataFrame:
    """Compute the ``count``, quartiles ``q1`` and ``q3``, and ``tail`` length of each sketch."""
    max_tails = F.create_map(
        *(
            F.lit(part)
            for rule in settings.rules
            for part in (rule.signal, rule.max_tail)
        )
    )
    q1 = F.col("q1")
    q3 = F.col("q3")
    max_tail = max_tails[F.col("signal")]
    quartiles = sketches.estimate_quantiles(sketch_df, keys, q1=0.25, q3=0.75)
    max_margin = settings.fence_spreads * F.greatest(q3 - q1, max_tail)
    is_inlier = sketches.bucket_value().between(q1 - max_margin, q3 + max_margin)
    inliers = sketch_df.join(quartiles.drop("count"), keys).filter(is_inlier)
    tail_bounds = sketches.estimate_quantiles(
        inliers, keys, first=settings.tail_share, last=1 - settings.tail_share
    )
    tail = F.least(F.greatest(q1 - F.col("first"), F.col("last") - q3), max_tail)
    return quartiles.join(tail_bounds.drop("count"), keys).select(
        *quartiles.columns, tail.alias("tail")
    )


def _compute_thresholds(metrics: DataFrame, settings: QualitySettings) -> DataFrame:
    """Compute ``fences`` per language and source: a map from each signal to its ``low`` and ``high`` thresholds."""
    values = F.create_map(
        *(
            part
            for rule in settings.rules
            for part in (F.lit(rule.signal), signal_columns()[rule.signal])
        )
    )
    long_form = metrics.select(*_GROUP_KEYS, F.explode(values).alias("signal", "value"))
    source_keys = [*_GROUP_KEYS, "signal"]
    language_keys = ["lang", "signal"]
    sketch_df = materialize(
        sketches.build_sketches(long_form, source_keys, F.col("value"))
    )
    source_stats = _compute_quantile_stats(sketch_df, source_keys, settings)
    language_stats = _compute_quantile_stats(
        sketches.merge(sketch_df, language_keys), language_keys, settings
    )
    language_stats = language_stats.withColumnsRenamed(
        {name: f"shared_{name}" for name in ("q1", "q3", "tail")}
    )

    is_large = F.col("count") >= settings.min_group_documents
    q1, q3, tail = (
        F.when(is_large, F.col(name)).otherwise(F.col(f"shared_{name}"))
        for name in ("q1", "q3", "tail")
    )
    spread = F.greatest(q3 - q1, tail, "shared_tail")
    margin = F.greatest(settings.fence_spreads * spread, F.lit(settings.min_margin))
    entry = F.struct(
        "signal", F.struct((q1 - margin).alias("low"), (q3 + margin).alias("high"))
    )
    stats = join_lookup(source_stats, language_stats.drop("count"), language_keys)
    return stats.groupBy(*_GROUP_KEYS).agg(
        F.map_from_entries(F.collect_list(entry)).alias("fences")
    )


def _violates_rule(rule: Rule) -> Column:
    value = signal_columns()[rule.signal]
    thresholds = F.col("fences")[rule.signal]
    return (value > thresholds["high"]) | (
        F.lit(rule.two_sided) & (value < thresholds["low"])
    )


def _evaluate_rules(
    docs: DataFrame, passthrough_col: Column, settings: QualitySettings
) -> DataFrame:
    too_short = F.col("n_words") < settings.min_words
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > settings.max_repeat_percent * F.col("n_words")
    counts = compute_text_counts(
        docs,
        passthrough_col,
        *(null_safe_key(name).alias(name) for name in _GROUP_KEYS),
    )
    metrics = materialize(counts.withColumn("base_failed", too_short | too_repetitive))
    thresholds = materialize(
        _compute_thresholds(metrics.filter("NOT base_failed"), settings)
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(_violates_rule(rule), rule.signal) for rule in settings.rules))
    )
    evaluated = join_lookup(metrics, thresholds, _GROUP_KEYS, "left").withColumn(
        "failed_rules", failed_rules
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def judge_quality(
    docs: DataFrame,
    settings: QualitySettings = QualitySettings(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the count columns for each ``text``, ``base_failed``, ``kept`` and the names of the ``failed_rules``.

    Documents that are too short or too repetitive fail the base rules, including null and empty texts. All other rows,
    duplicates included, contribute to the thresholds for their ``lang`` and ``source``. A null language or source
    forms its own group, and small groups fall back to language-level thresholds. A value equal to a threshold passes.
    Output columns overwrite input columns of the same name; empty input gives empty output.
    """
    return unpack_row(
        _evaluate_rules(docs, pack_row(keep), settings),
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "failed_rules",
    )


def _rule_input_digest() -> Column:
    """Hash all of a row's rule inputs into a join key, so its text need not be materialized with its counts."""
    group_hashes = (F.sha1(null_safe_key(name)) for name in _GROUP_KEYS)
    return F.unhex(F.sha1(F.concat(*group_hashes, text_or_empty()))).alias("digest")


def keep_good_documents(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with all columns unchanged."""
    rejected = _evaluate_rules(docs, _rule_input_digest(), settings).filter("NOT kept")
    return anti_join(
        docs.select(pack_row(), _rule_input_digest()), rejected, "digest"
    ).select("row.*")
