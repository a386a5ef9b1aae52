"""Structured Streaming jobs that maintain tables incrementally, handling late, duplicate and updated records."""
