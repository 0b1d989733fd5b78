"""Operators that turn a corpus of documents into training data for language models.

A document is a row with an integer `doc_id` and a `text`. Unless documented otherwise, null text is treated as
empty, duplicate rows each produce a result, and output columns overwrite input columns of the same name.
Texts are always processed in full.

Nothing else in the library imports this package.
"""
