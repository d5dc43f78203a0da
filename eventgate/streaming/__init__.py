"""Structured Streaming flows, each of which incrementally updates one table."""
