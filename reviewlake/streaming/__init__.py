"""Structured Streaming jobs: loads and running aggregates as files arrive."""
