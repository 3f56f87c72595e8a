"""Operators that turn raw pages and documents into training data for language models.

Each subpackage implements one operator and exports its entry points. All operators follow these conventions:

- A document is a row with a ``text`` column. Null text is treated as empty, and text is never truncated.
- Rows are never joined by id, so null and duplicate ids are safe, and each duplicate row gets its own result.
- Other columns pass through, except that a result column replaces an input column of the same name. Operators
  that materialize their input between two passes accept ``keep``, the columns to pass through, to avoid storing
  text that is not needed downstream.
- Empty input produces an empty result with the usual schema.
"""
