"""Preparing text and embeddings for training language models, at corpus scale.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to a folder of tables.  Nothing else in the library imports this subpackage.
"""
