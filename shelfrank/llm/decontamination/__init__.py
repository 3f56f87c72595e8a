"""Detect and remove training documents that contain benchmark items."""

from shelfrank.llm.decontamination.items import as_questions_and_answers
from shelfrank.llm.decontamination.leaks import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
)

__all__ = [
    "LeakSettings",
    "as_questions_and_answers",
    "drop_contaminated",
    "find_leaks",
]
