"""Preparation of text, page and vector collections for language-model training."""
