"""Batch jobs that load, clean, materialise and refresh tables."""
