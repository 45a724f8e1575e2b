"""Preparation of language-model training text: filters, near duplicates, personal data, packing."""
