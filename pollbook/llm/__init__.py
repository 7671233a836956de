"""Preparation of text for language-model training: cleaning, de-duplication, tokens and packing."""
