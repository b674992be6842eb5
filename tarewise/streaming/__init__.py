"""Structured Streaming jobs over the readings stream."""
