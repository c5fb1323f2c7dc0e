"""Structured Streaming jobs over arriving arrival records."""
