"""Structured Streaming jobs that keep data lake tables up to date."""
