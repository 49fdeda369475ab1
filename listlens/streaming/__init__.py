"""Structured Streaming jobs that keep click and attribution tables current."""
