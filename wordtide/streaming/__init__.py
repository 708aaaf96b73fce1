"""Continuous versions of the counting analyses (Structured Streaming)."""
