"""Corpus preprocessing for language models: filtering, scanning, deduplication, tokenization and vector search."""
