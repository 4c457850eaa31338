"""Prepare text corpora for language model training: filter, deduplicate, score and pack.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Nothing else in
the library depends on this package.
"""
