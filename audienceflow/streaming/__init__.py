"""Structured Streaming versions of the incremental tables."""
