"""Corpus operators for language-model training data: sharding, filtering, deduplication, packing, archives."""
