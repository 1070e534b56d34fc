"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables ``documents`` and ``pages`` of a folder.
"""
