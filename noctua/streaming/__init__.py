"""Incremental ingest of place releases with Structured Streaming."""
