"""Preparing text corpora for language-model training: filters, near-duplicate removal, chat formatting and packing."""
