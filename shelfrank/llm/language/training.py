"""Language classifier training on a bounded sample of labelled documents, with one task per SVM."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.batches import Ragged, map_texts, sizes_to_offsets, struct_array
from shelfrank.llm.language.features import NUM_FEATURES, compute_ngram_profiles
from shelfrank.llm.language.identification import (
    UNDETERMINED,
    LanguageModel,
    has_letter,
)
from shelfrank.llm.language.machines import OneVersusOne, fit_linear_svm
from shelfrank.llm.language.norms import LanguageProfiles, fit_language_profile
from shelfrank.operators.joins import join_lookup
from shelfrank.sources.scratch import materialize

# ISO 639-1 codes of languages that are related closely enough to be confused.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

# The model is shipped to every task. With this many SVMs it takes 64 MB.
MAX_SVMS = 2048

# Maps each class of a one-vs-one classifier to the languages it contains.
ClassificationTask = dict[str, list[str]]


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. Each SVM uses at most ``examples_per_class`` full texts per class; ``cost`` is its C penalty.

    A label that matches no family after stripping its region subtag (as in ``pt-BR``) forms its own family.
    ``learn_norms`` can be disabled if the model does not need to reject unknown languages.
    """

    examples_per_class: int = 1000
    cost: float = 10.0
    families: Mapping[str, Sequence[str]] = field(
        default_factory=LANGUAGE_FAMILIES.copy
    )
    seed: int = 42
    learn_norms: bool = True

    def family_of(self, label: str) -> str:
        """Return the family name for a language label."""
        code = label.lower().replace("_", "-").partition("-")[0]
        return next(
            (name for name, members in self.families.items() if code in members), code
        )


def _compute_sparse_profiles(texts: pa.Array) -> pa.StructArray:
    profiles = compute_ngram_profiles(texts)
    rows, columns = np.nonzero(profiles)
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    return struct_array(
        columns=Ragged(columns.astype(np.int16), offsets).to_arrow(),
        values=Ragged(profiles[rows, columns], offsets).to_arrow(),
    )


def _sample_training_examples(docs: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Sample the lowest-hash documents per language and return their sparse profiles, numbered by ``rank``."""
    labelled = docs.filter((F.col("lang") != UNDETERMINED) & has_letter())
    counts = materialize(labelled.groupBy("lang").count())
    sample_key = F.xxhash64(F.lit(settings.seed), "doc_id", "text") / 2.0**64 + 0.5
    # Downsample first so the window ranks only a few thousand rows per language, regardless of corpus size.
    candidates = join_lookup(
        labelled.select("lang", "text", sample_key.alias("ticket")), counts, "lang"
    ).filter(
        F.col("ticket") * F.col("count") <= 1.25 * settings.examples_per_class + 25
    )
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    )
    profile = map_texts(
        _compute_sparse_profiles, "text", "columns array<short>, values array<float>"
    ).alias("profile")
    sampled = ranked.filter(F.col("rank") <= settings.examples_per_class)
    return sampled.select("lang", "rank", profile).select("lang", "rank", "profile.*")


def _assign_svm_labels(
    tasks: Sequence[ClassificationTask], examples_per_class: int
) -> Iterator[dict]:
    """Yield the binary label and example quota for each language in each pairwise SVM."""
    pairs = (pair for task in tasks for pair in combinations(task.values(), 2))
    for svm_id, pair in enumerate(pairs):
        for sign, members in zip((1, -1), pair):
            quota = ceil(examples_per_class / len(members))
            yield from (
                {"machine": svm_id, "lang": lang, "sign": sign, "quota": quota}
                for lang in members
            )


def _fit_classifiers(
    examples: DataFrame, tasks: Sequence[ClassificationTask], settings: LanguageSettings
) -> list[OneVersusOne]:
    def fit_svm(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("lang", "ascending"), ("rank", "ascending")])
        indices = Ragged.from_arrow(rows["columns"])
        values = Ragged.from_arrow(rows["values"])
        svm_weights = fit_linear_svm(
            indices, values, rows["sign"].to_numpy(), NUM_FEATURES, settings.cost
        )
        return pa.table({"machine": rows["machine"][:1], "weights": [svm_weights]})

    weights = np.zeros((0, NUM_FEATURES), np.float32)
    if svm_labels := list(_assign_svm_labels(tasks, settings.examples_per_class)):
        labelled = examples.join(
            examples.sparkSession.createDataFrame(pa.Table.from_pylist(svm_labels)),
            "lang",
        )
        svms = (
            labelled.filter("rank <= quota")
            .groupBy("machine")
            .applyInArrow(fit_svm, "machine long, weights array<float>")
        )
        weights = Ragged.from_arrow(
            svms.toArrow().sort_by("machine")["weights"]
        ).values.reshape(-1, NUM_FEATURES)
    weights_by_task = Ragged(
        weights, sizes_to_offsets([comb(len(task), 2) for task in tasks])
    )
    return [
        OneVersusOne(tuple(task), weights_by_task[i]) for i, task in enumerate(tasks)
    ]


def _fit_language_profiles(examples: DataFrame) -> LanguageProfiles:
    def fit_profile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        weights, threshold = fit_language_profile(
            Ragged.from_arrow(rows["columns"]), Ragged.from_arrow(rows["values"])
        )
        return pa.table({"weights": [weights], "least_fit": [threshold]})

    fitted = (
        examples.groupBy("lang")
        .applyInArrow(fit_profile, "weights array<float>, least_fit double")
        .toArrow()
    )
    return LanguageProfiles(
        Ragged.from_arrow(fitted["weights"]).values.reshape(-1, NUM_FEATURES),
        fitted["least_fit"].to_numpy(),
    )


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``; ``doc_id`` is used only for sampling.

    Rows with no label or no letters are ignored. A model trained on one language always predicts it, and one trained
    on none never predicts a language. Raises ``ValueError`` if the labels would need more than ``MAX_SVMS`` SVMs.
    """
    examples = materialize(_sample_training_examples(docs, settings))
    # Separating n labels takes at least n - 1 SVMs, so there is no need to collect more labels than this.
    labels = sorted(
        row.lang for row in examples.select("lang").distinct().take(MAX_SVMS + 2)
    )
    families: ClassificationTask = defaultdict(list)
    for label in labels:
        families[settings.family_of(label)].append(label)
    tasks = [
        families,
        *({label: [label] for label in members} for members in families.values()),
    ]
    if sum(comb(len(task), 2) for task in tasks) > MAX_SVMS:
        raise ValueError(
            f"the labels need over {MAX_SVMS} machines: clean them, or group them into families"
        )
    family_classifier, *language_classifiers = _fit_classifiers(
        examples, tasks, settings
    )
    language_profiles = (
        _fit_language_profiles(examples) if labels and settings.learn_norms else None
    )
    return LanguageModel(
        family_classifier, dict(zip(families, language_classifiers)), language_profiles
    )
