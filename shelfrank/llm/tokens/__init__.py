"""Exact token counts from a tokenizer compiled to a finite-state transducer."""

from shelfrank.llm.tokens.counting import count_tokens

__all__ = ["count_tokens"]
