"""Operators that turn a corpus of documents into training data for language models.

A *documents* DataFrame has an integer ``doc_id`` and a string ``text``; either may be null or
duplicated. Operators that add columns overwrite those of the same name and pass all others through.
Operators that remove text also update ``n_chars``, if that column exists.
Nothing else in the library imports this package.
"""
