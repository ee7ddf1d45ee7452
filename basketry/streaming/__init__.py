"""Structured Streaming jobs over arriving load rows."""
