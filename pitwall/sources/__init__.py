"""Readers of raw drops and of stored tables."""
