"""Readers for the raw landing formats and the warehouse, and the sinks that write to it."""
