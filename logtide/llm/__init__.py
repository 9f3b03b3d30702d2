"""Operators for building training corpora from documents, web pages and embeddings.

Each module holds one operator as a function over DataFrames. ``queries.py``
applies each of them, with production parameters, to a folder of tables.
"""
