"""Preparing text corpora for language-model training: scanning, scoring, deduplicating, mixing and packing."""
