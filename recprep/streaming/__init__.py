"""Structured Streaming versions of the corpus maintenance jobs."""
