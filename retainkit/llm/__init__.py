"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and any
further columns) and the query that applies it to a folder's ``documents`` table.  A missing
text counts as an empty one everywhere.
"""
