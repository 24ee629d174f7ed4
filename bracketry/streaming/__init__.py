"""Structured Streaming versions of record keeping and scoring."""
