"""Structured Streaming jobs. Each produces the same final result as its batch counterpart."""
