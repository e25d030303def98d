"""Preparing text for language-model training: cleaning, de-duplication, search, mixing and packing."""
