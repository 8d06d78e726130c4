"""Structured Streaming jobs over arriving submissions and corpus files."""
