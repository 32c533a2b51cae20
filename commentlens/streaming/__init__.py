"""Structured Streaming versions of the ingest stages."""
