"""Structured Streaming versions of the loading jobs."""
