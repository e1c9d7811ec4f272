"""Corpus deduplication: near-duplicate documents, near-duplicate embeddings and repeated passages."""
