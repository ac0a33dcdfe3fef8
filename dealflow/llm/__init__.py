"""Operators that prepare text corpora and embeddings for model training.

Nothing else in the library imports this package.
"""
