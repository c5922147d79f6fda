"""Structured Streaming jobs: incremental rating ingest and continuously maintained counts."""
