"""Main text extraction from web pages using per-host wrapper induction."""

from shelfrank.llm.extraction.main_text import extract_main_text, infer_wrappers

__all__ = ["extract_main_text", "infer_wrappers"]
