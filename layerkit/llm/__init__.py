"""Preparation of language-model training data: language, deduplication, packing."""
