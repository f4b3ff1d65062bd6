"""Structured Streaming jobs: topic consumers, feed loading and live counts."""
