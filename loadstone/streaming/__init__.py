"""Structured Streaming jobs that keep tables up to date as rows arrive."""
