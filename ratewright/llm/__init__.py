"""Operators that turn a raw text corpus into training data for language models.

Operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name. Null text
is treated as empty, and empty input produces empty output. Reports return one row per input row,
including duplicates; filters and rewrites preserve the input columns.
"""
