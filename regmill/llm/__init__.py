"""Operators that prepare a text corpus for training a language model.

They read a table of documents with the columns `doc_id` and `text`. Nothing else in the library
depends on this package.
"""
