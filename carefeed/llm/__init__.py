"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function on DataFrames. ``jobs`` applies
them to the corpus tables of a folder.
"""
