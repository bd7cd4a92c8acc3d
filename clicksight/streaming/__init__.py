"""Structured Streaming versions of the cutoff jobs."""
