"""Preparation of text corpora for language-model training: deduplication,
filtering, extraction, tokenising, packing and sharding."""
