"""Structured Streaming jobs over visit rows arriving as files."""
