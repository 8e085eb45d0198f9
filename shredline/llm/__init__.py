"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents (or embeddings) and the thin
report that ``__spark_entry__`` registers for it. Nothing else in the library uses
this package.
"""
