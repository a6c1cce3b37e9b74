"""Structured Streaming jobs over the election-night station message feed."""
