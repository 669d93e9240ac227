"""Structured Streaming jobs: continuous ingest, stateful dedup, topic counts."""
