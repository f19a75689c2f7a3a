"""Structured Streaming jobs for the data mart."""
