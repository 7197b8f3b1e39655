"""Operators that prepare text, pages and embeddings for training language models.

Each module holds one operator with its general interface, and a ready-made
job over a tables folder, a function of (spark, tables folder).
"""
