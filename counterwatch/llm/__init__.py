"""Preparing text for language-model training: quality, duplicates, personal
data, language, mixing and packing. Nothing outside this package imports it."""
