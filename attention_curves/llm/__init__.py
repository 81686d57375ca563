"""Preparing text corpora for language-model training: extraction, filters, de-duplication, packing."""
