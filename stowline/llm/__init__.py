"""Prepare text for language model training: extract, filter, deduplicate, tokenize and pack.

Nothing else in the library depends on this package.
"""
