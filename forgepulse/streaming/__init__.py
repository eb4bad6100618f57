"""Structured Streaming jobs over the archive folder."""
