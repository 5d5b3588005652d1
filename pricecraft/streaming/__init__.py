"""Structured Streaming jobs: ingest of landing price lines and scoring of
arriving prediction requests, both restartable and exactly-once."""
