"""Preparation of language-model training data: deduplication, scoring, mixing and packing of text."""
