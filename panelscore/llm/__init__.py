"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents; ``jobs`` applies them
with production settings to the tables of a folder. Nothing else in the library
depends on this package.
"""
