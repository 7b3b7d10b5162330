"""Readers and writers: raw tables, text exports, staged tables, scores and metrics."""
