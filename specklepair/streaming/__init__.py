"""Structured Streaming jobs: incremental ingest, score upserts and hourly counts."""
