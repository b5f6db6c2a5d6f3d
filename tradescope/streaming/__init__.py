"""Structured Streaming versions of the ingest and running reports."""
