"""Corpus preparation for language model training: filtering, deduplication, tokenization, packing and archiving.

Nothing else in the library depends on this package.
"""
