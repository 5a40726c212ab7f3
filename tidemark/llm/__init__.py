"""Operators that prepare text for language-model training, and the jobs that apply them.

Each module holds one operator over a DataFrame of documents, vectors or pages. ``jobs`` runs them
on the tables of a data directory.
"""
