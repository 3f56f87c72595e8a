"""Score texts with language models trained on the corpus itself."""

from shelfrank.llm.scoring.scores import ScoringSettings, score_texts

__all__ = ["ScoringSettings", "score_texts"]
