"""Structured Streaming versions of the relay, ingest and reports."""
