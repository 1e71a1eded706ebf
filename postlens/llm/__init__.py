"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
Operators read the columns they name and return new columns beside the row
key, so further columns of the input never matter.
"""
