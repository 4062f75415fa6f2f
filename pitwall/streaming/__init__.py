"""Structured Streaming jobs over landed responses."""
