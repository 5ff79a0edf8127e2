"""Structured Streaming jobs: incremental ingest, silver upserts and running state counts."""
