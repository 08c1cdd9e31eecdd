"""Preparing text for language-model training: filtering, de-duplication, redaction, tokenising and packing."""
