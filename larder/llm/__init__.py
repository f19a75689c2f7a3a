"""Operators that turn a crawl into training data for language models.

The package builds on the mart's shared utilities, and nothing in the mart depends on it.
See `README.md` in this directory for a description of the operators.
"""
