"""Operators for preparing language-model training data: scoring, filtering, removing
duplicates, tokenizing, packing, nearest neighbours and web archives."""
