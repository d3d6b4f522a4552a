"""Operators that prepare text for training language models: deduplication, filtering, tokens, packing, search."""
