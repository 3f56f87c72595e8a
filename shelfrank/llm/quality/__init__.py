"""Quality rules with adaptive thresholds per language and source."""

from shelfrank.llm.quality.rules import (
    QualitySettings,
    Rule,
    judge_quality,
    keep_good_documents,
)

__all__ = ["QualitySettings", "Rule", "judge_quality", "keep_good_documents"]
