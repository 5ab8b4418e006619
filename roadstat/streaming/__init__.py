"""Structured Streaming jobs over arriving count rows and weather reports."""
