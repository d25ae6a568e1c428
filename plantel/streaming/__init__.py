"""Structured Streaming jobs over arriving pages, batches and salary entries."""
