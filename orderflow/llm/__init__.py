"""Operators that prepare text corpora and conversations for training language models.

Nothing else in the library depends on this subpackage.
"""
