"""Structured Streaming jobs that keep the daily report current as snapshot
files arrive."""
