"""Structured Streaming jobs: ingest files as their listings arrive, and count arrivals per day."""
