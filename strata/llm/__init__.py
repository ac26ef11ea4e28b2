"""Preparation of text corpora for language-model training: de-duplication, filtering, scoring and packing."""
