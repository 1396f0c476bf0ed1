"""Preparing large text corpora for language-model training: scoring, cleaning,
de-duplication, mixing, packing, extraction and search."""
