"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the stored tables. Nothing else in the package imports this one.
"""
