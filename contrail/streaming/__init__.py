"""Incremental loading on Structured Streaming."""
