"""Structured Streaming forms of the ingest, error-group, alert and sampling jobs."""
