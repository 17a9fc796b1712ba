"""Structured Streaming jobs over arriving rental files."""
