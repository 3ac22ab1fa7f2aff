"""Structured Streaming jobs. Each runs on any source, live or replayed, and can be restarted."""
