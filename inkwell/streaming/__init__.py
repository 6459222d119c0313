"""Structured Streaming jobs over a feed landing folder."""
