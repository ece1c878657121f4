"""Structured Streaming jobs that keep marketplace results current as raw rows arrive."""
