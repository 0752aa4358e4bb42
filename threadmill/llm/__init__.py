"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. It
either adds columns to its input, replacing any with the same name, or returns a new table and
ignores the other input columns. Empty input produces an empty result with the usual schema.
"""
