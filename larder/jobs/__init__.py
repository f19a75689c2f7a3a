"""Batch ETL jobs, each of which is safe to rerun."""
