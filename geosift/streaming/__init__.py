"""Structured Streaming jobs over the place table and the fetch log."""
