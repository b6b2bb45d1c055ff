"""Operators that prepare a text corpus for training language models.

Each module holds one operator over a ``documents`` table (doc_id, text, lang,
source, n_chars); ``queries`` applies them to stored tables. Nothing outside
this package imports it.
"""
