"""Structured Streaming jobs over the request stream."""
