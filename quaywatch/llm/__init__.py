"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization and archives.

Operators take a DataFrame with the columns ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Every input row gets its own result, even with duplicate rows, duplicate ids or null ids. Empty input produces empty
  output.
- Reports return only their own columns and filters return the input columns unchanged, so other columns may have
  any name.
"""
