"""Structured Streaming jobs. Each is a function that returns a `Consumer`."""
