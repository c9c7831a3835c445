"""Structured Streaming jobs over the landed event feed."""
