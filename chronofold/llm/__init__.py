"""Operators that prepare training data for language models.

Each module holds one operator with its own interface and, beside it, the
query that applies it to the tables of a folder. Nothing else in the library
imports this package.
"""
