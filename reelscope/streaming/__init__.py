"""Structured Streaming jobs over arriving frame rows."""
