"""Schemas, table readers and writers, the landing folder and the vendor fetch."""
