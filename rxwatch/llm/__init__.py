"""Corpus preparation for language-model training data: filtering, deduplication, packing and token files."""
