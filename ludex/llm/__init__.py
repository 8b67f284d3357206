"""Preparation of language-model training data: archives, deduplication, scoring, mixing and packing."""
