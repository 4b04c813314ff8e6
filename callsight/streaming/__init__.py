"""Incremental feeds and Structured Streaming jobs."""
