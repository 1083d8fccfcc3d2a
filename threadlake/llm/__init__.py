"""Corpus preparation for language model training: filtering, deduplication, tokenization, packing.

Each operator's docstring lists its required input columns. Operators that add columns overwrite
existing columns of the same name and preserve all others. Nothing else in the library depends on
this package.
"""
