"""Language identification for documents using a trained model."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import map_texts, struct_array
from shelfrank.llm.columns import pack_row, with_struct_fields
from shelfrank.llm.language.features import compute_ngram_profiles
from shelfrank.llm.language.machines import OneVersusOne
from shelfrank.llm.language.norms import LanguageProfiles

UNDETERMINED = "und"


def has_letter() -> Column:
    """Return whether ``text`` contains at least one Unicode letter."""
    return F.col("text").rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Two-stage classifier: ``families`` predicts the family, then ``languages`` predicts the language within it.

    The optional ``norms`` are used to reject languages that were not seen in training.
    """

    families: OneVersusOne
    languages: dict[str, OneVersusOne]
    norms: LanguageProfiles | None = None

    def _vote(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        family = np.full(len(profiles), None)
        score = np.zeros(len(profiles))
        language = np.full(len(profiles), UNDETERMINED, object)
        if self.languages:
            has_features = profiles.any(axis=1)
            family[has_features], score[has_features] = self.families.vote(
                profiles[has_features]
            )
        for family_name, classifier in self.languages.items():
            in_family = family == family_name
            language[in_family], confidence = classifier.vote(profiles[in_family])
            score[in_family] *= confidence
        return language, score, family

    def _recognise(self, texts: pa.Array) -> pa.Array:
        profiles = compute_ngram_profiles(texts)
        language, *_ = self._vote(profiles)
        if self.languages:
            language[~self.norms.accept(profiles)] = UNDETERMINED
        return pa.array(language, pa.string())

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        language, score, family = self._vote(compute_ngram_profiles(texts))
        return struct_array(
            lang_pred=pa.array(language, pa.string()),
            score=score,
            family=pa.array(family, pa.string()),
        )

    def prediction(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``family``, predicted from the text alone."""
        return map_texts(
            self._predict, text, "lang_pred string, score double, family string"
        )

    def recognised_language(self, text: Column | str = "text") -> Column:
        """Return the predicted language, or ``und`` if the text matches none of the trained languages."""
        if self.languages and not self.norms:
            raise ValueError(
                "the model cannot reject other languages: train it with learn_norms"
            )
        return map_texts(self._recognise, text, "string")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``family`` and a ``score`` from 0 to 1, the product of both stages' confidences.

    Only ``text`` is read, without truncation. A text that is null or has no letters gets ``und`` with score 0, as does
    every text if the training set was empty. Exact ties are broken by name, and duplicate rows get the same result.
    Output columns overwrite input columns of the same name; empty input gives empty output.
    """
    return with_struct_fields(docs, model.prediction())


def keep_identified_documents(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter to documents in one of ``languages``, or in any trained language by default.

    A text must meet at least one language's threshold, calibrated on held-out examples. If ``min_score`` is given, the
    classifier's ``score`` is used instead, which only measures confidence relative to the other trained languages.
    """
    if min_score is None:
        identified = docs.select(
            pack_row(), model.recognised_language().alias("lang_pred")
        )
    else:
        predictions = docs.select(pack_row(), model.prediction().alias("prediction"))
        identified = predictions.select("row", "prediction.*").filter(
            F.col("score") >= min_score
        )
    language = F.col("lang_pred")
    return identified.filter(
        language != UNDETERMINED if languages is None else language.isin(*languages)
    ).select("row.*")
