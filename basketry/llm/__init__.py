"""Operators that prepare text for training language models: filters, deduplication, scans, counts and mixing."""
