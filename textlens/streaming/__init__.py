"""Structured Streaming versions of the ingest, counting and scoring jobs."""
