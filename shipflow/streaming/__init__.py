"""Streaming jobs: sheet ingest and reply reconciliation."""
