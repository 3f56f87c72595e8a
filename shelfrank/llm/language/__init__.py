"""Two-stage language identification: predict the family, then the language within it."""

from shelfrank.llm.language.identification import (
    UNDETERMINED,
    LanguageModel,
    has_letter,
    identify_languages,
    keep_identified_documents,
)
from shelfrank.llm.language.training import LanguageSettings, train_language_model

__all__ = [
    "UNDETERMINED",
    "LanguageModel",
    "LanguageSettings",
    "has_letter",
    "identify_languages",
    "keep_identified_documents",
    "train_language_model",
]
