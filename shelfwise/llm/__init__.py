"""Preparation of text corpora for language-model training: quality, personal
data, duplicates, source mixing, packing, and web page extraction."""
