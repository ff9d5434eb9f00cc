"""Operators that turn crawled pages into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, an operator
that preserves its input columns overwrites any that share a name with one of its output columns,
and is unaffected by extra columns.
"""
