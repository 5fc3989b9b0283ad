"""Preparation of training text for language models: cleaning, deduplication, scoring and packing."""
