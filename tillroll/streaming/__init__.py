"""Structured Streaming versions of the ingest, report and correction jobs."""
