"""Preparation of language-model training data: filters, near-duplicates, tokens, mixing, search."""
