"""Structured Streaming jobs: results kept up to date as rows arrive."""
