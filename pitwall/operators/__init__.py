"""Reusable DataFrame operators: validation and de-duplication, upserts, ranking."""
