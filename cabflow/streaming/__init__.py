"""Structured Streaming ingest of newly landed downloads."""
