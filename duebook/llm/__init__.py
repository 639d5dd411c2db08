"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Per-document operators add columns to their
input, overwriting any with the same name. Cross-document operators return their own schema and
ignore other input columns.
"""
