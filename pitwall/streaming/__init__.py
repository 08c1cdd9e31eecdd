"""Streaming pickup of new drop files and live aggregates over them."""
