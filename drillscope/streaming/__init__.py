"""Incremental versions of the landing jobs on Structured Streaming."""
