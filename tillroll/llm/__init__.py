"""Corpus preprocessing for language model training: filtering, deduplication, search, tokenization and packing.

Nothing else in tillroll depends on this package. See its README for an overview of the modules.
"""
