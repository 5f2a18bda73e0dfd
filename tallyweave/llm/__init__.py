"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface over DataFrames;
``reports`` applies them to the stored tables ``documents``, ``pages``,
``labels`` and ``benchmark``.  Nothing else in the library imports this package.
"""
