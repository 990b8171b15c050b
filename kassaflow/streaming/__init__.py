"""Structured Streaming jobs over the request feeds."""
