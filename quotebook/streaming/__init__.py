"""Structured Streaming loaders over the landing folder."""
