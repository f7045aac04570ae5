"""Structured Streaming jobs over received text lines."""
