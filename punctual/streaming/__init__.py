"""Structured Streaming jobs: exactly-once request intake and scoring."""
