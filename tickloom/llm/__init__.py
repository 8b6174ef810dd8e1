"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
depends on this package. Operators that add columns overwrite input columns of the same name and
preserve all others, regardless of their names.
"""
