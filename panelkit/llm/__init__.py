"""Operators that prepare text and embeddings for training language models.

Each module holds one operator over plain DataFrames; `queries` applies them to the
tables of a folder with production parameters.  Nothing else in the library needs
this subpackage.
"""
