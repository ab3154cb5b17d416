"""Structured Streaming jobs over the landing feed and the raw API responses."""
