"""Operators for preparing language-model training data: filtering, near-duplicate and passage
removal, secret scans, source mixing, tokenisation, archives, scoring and vector search."""
