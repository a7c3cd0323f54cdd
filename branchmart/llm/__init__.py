"""Preparing text corpora for language-model training: cleaning, deduplication, tokens, scores and archives."""
