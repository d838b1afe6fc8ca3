"""Structured Streaming jobs: running word counts, live totals, spot coverage and series appends."""
