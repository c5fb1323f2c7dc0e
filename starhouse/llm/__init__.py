"""Preparation of language-model training text: language, duplicates, leaks, secrets,
personal data, quality and packing."""
