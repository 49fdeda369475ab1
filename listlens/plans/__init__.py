"""Composed jobs: the published metrics and comparison documents."""
