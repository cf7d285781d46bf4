"""Structured Streaming jobs over arriving messages and files."""
