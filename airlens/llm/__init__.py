"""Preparing text corpora for language-model training.

Each module holds one operator and the query that applies it to a data folder. Nothing outside
this package depends on it.
"""
