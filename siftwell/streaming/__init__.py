"""Structured Streaming jobs. Each ``start_*`` function takes a streaming DataFrame and returns the running query."""
