"""Structured Streaming jobs: hourly counts kept current, lookups answered as they arrive."""
