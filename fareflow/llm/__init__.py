"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables with production settings. Nothing else in the library
imports this package.
"""
