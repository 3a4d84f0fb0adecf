"""Structured Streaming jobs: ingest and running counts that resume after a stop."""
