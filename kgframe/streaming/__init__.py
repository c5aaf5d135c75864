"""Incremental ingest of dump lines with Structured Streaming."""
