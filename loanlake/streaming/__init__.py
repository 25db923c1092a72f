"""Structured Streaming jobs that incrementally update tables as new row versions arrive."""
