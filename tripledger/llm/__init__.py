"""Operators that prepare text, pages and embeddings for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables.  Nothing outside this folder imports it.
"""
