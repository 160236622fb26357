"""Operators that prepare text corpora for training language models.

Every operator takes plain DataFrames and returns one; ``jobs`` applies them to
a folder of tables. Nothing else in the library imports this package.
"""
