"""Preparation of language-model training text: filters, deduplication, extraction, packing."""
