"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or web pages); ``queries`` applies
them to the tables of a folder.  Operators read the columns they are told to (``key`` and
``text``, by default ``doc_id`` and ``text``), ignore all others, and never fail on NULLs,
empty texts, repeated rows or empty tables.
"""
