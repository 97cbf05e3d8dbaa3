"""Preparation of text corpora for training: cleaning, deduplication, filtering, scoring and mixing."""
