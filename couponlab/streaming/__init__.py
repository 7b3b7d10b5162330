"""Structured Streaming versions of the staging, counting and scoring jobs."""
