"""Incremental versions of the ingest and fact jobs on Structured Streaming."""
