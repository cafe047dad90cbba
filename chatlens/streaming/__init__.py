"""Structured Streaming jobs that incrementally update an archive and its live tables."""
