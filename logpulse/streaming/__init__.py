"""Structured Streaming jobs: the continuous analysis, landing, views, windows and folder ingest."""
