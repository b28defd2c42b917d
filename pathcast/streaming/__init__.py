"""Structured Streaming jobs: cell ingest and current-plan upserts."""
